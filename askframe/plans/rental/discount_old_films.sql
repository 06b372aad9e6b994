SELECT film_id, title, release_year,
       if(release_year < 2020, round(rental_rate * 0.9, 2), rental_rate)::DECIMAL(4, 2) AS rental_rate,
       if(release_year < 2020, TIMESTAMPTZ '2026-01-01 00:00:00+00', last_update) AS last_update
FROM films
