SELECT channel_key, channel_name, channel_type, commission_rate, count(*) AS bookings,
       sum(total_revenue) AS total_revenue, sum(total_revenue * commission_rate) AS commission_paid
FROM reservations
WHERE NOT is_cancelled
GROUP BY ALL
