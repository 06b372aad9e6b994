SELECT row_number() OVER (ORDER BY sum(total_revenue) DESC, guest_key, guest_name, loyalty_tier)::INT AS position,
       guest_key, guest_name, loyalty_tier, count(*) AS stays, sum(nights_stayed)::BIGINT AS nights,
       sum(total_revenue) AS lifetime_value
FROM reservations
WHERE NOT is_cancelled
GROUP BY guest_key, guest_name, loyalty_tier
QUALIFY position <= 10
