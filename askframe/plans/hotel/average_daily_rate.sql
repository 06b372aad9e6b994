SELECT room_type_key, room_type_name, count(*) AS bookings, avg(room_rate) AS avg_daily_rate,
       sum(total_room_revenue) AS room_revenue
FROM reservations
WHERE NOT is_cancelled
GROUP BY ALL
