SELECT rental_id, payment_no::INT AS payment_no, p.payment_id, customer_id, staff_id, p.amount, p.payment_date,
       strftime(p.payment_date AT TIME ZONE 'UTC', '%Y-%m') AS pay_month
FROM (SELECT *, unnest(payments) AS p, generate_subscripts(payments, 1) AS payment_no FROM rentals)
WHERE p.payment_id IS NOT NULL AND p.amount IS NOT NULL AND pay_month LIKE '2025-%'
