SELECT channel_key, channel_name, channel_type, count(*) AS bookings, count(*) FILTER (is_cancelled) AS cancellations,
       round((100000 * cancellations // bookings) * 0.001, 2)::DECIMAL(5, 2) AS cancellation_pct
FROM reservations
GROUP BY channel_key, channel_name, channel_type
