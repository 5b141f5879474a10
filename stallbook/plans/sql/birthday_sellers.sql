SELECT customer_id, first_name, last_name, email, birth_date, ventas_enero_2020
FROM (${january_sellers})
WHERE strftime(birth_date, '%m-%d') = '09-22' AND ventas_enero_2020 > 1500
ORDER BY ventas_enero_2020 DESC, customer_id
