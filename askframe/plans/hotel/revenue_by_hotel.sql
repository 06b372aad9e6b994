SELECT hotel_key, hotel_name, hotel_city, star_rating, count(*) AS bookings, sum(total_revenue) AS total_revenue,
       sum(total_room_revenue) AS room_revenue, sum(food_bev_revenue) AS food_revenue
FROM reservations
WHERE NOT is_cancelled
GROUP BY ALL
