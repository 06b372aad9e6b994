WITH
-- include plans/sales/priced_orders.sql
, extent AS (
    SELECT min(amount)::DECIMAL(30, 2) AS low, max(amount)::DECIMAL(30, 2) AS high, if(low = high, 1, 20) AS bins
    FROM priced_orders
), bins AS (
    SELECT bin_no, bins, low + (high - low) * 0.05 * (bin_no - 1) AS lower, low + (high - low) * 0.05 * bin_no AS upper
    FROM (SELECT *, unnest(generate_series(1, bins))::INT AS bin_no FROM extent WHERE low IS NOT NULL)
)
SELECT bin_no, lower::DOUBLE AS lower_edge, upper::DOUBLE AS upper_edge, count(amount) AS order_count
FROM bins LEFT JOIN priced_orders ON amount >= lower AND (amount < upper OR bin_no = bins.bins)
GROUP BY ALL
