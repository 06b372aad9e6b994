SELECT hotel_key,
       first(hotel_name ORDER BY reservation_key DESC, hotel_name DESC, hotel_city DESC) AS hotel_name,
       first(hotel_city ORDER BY reservation_key DESC, hotel_name DESC, hotel_city DESC) AS hotel_city,
       count(*) AS fact_rows, count(DISTINCT guest_key) AS guests, sum(nights_stayed)::BIGINT AS nights,
       sum(total_revenue) AS total_revenue
FROM reservations
GROUP BY hotel_key
