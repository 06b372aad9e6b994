WITH paid AS (
    SELECT customer_id, date_trunc('month', p.payment_date) AS paid_in,
           count(*) AS payment_count, sum(p.amount) AS total_paid
    FROM (SELECT customer_id, unnest(payments) AS p FROM rentals)
    GROUP BY ALL
    HAVING payment_count > 1 AND total_paid > 5
), contacts AS (
    SELECT customer_id, customer_name, customer_email FROM rentals
    QUALIFY rental_id = max(rental_id) OVER (PARTITION BY customer_id)
)
SELECT CAST(paid_in + INTERVAL 3 MONTH AS DATE) AS report_month,
       customer_id, customer_name, customer_email, payment_count, total_paid
FROM paid JOIN contacts USING (customer_id)
WHERE paid_in IN (SELECT date_trunc('month', rental_date) FROM rentals)
