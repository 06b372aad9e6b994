SELECT row_number() OVER (ORDER BY length_minutes DESC, film_id)::INT AS position, film_id, title, length_minutes,
       (length_minutes / 60)::DECIMAL(10, 2) AS hours
FROM films
WHERE length_minutes IS NOT NULL
QUALIFY position <= 10
