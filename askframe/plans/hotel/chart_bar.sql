WITH hotels AS (
    SELECT row_number() OVER (ORDER BY sum(total_revenue) DESC, hotel_key)::INT AS position, hotel_key,
           min(hotel_name) AS hotel_name,
           coalesce(sum(total_revenue) FILTER (check_in_date_key <= 20250331), 0) AS q1,
           coalesce(sum(total_revenue) FILTER (check_in_date_key >= 20250401), 0) AS q2
    FROM reservations
    WHERE NOT is_cancelled
      AND (check_in_date_key BETWEEN 20250101 AND 20250331 OR check_in_date_key BETWEEN 20250401 AND 20250630)
    GROUP BY hotel_key
    QUALIFY position <= 10
)
SELECT position, 'Q1' AS series, hotel_key, hotel_name, q1 AS revenue FROM hotels
UNION ALL SELECT position, 'Q2', hotel_key, hotel_name, q2 FROM hotels
