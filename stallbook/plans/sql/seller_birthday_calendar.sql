WITH upcoming AS (
    SELECT strftime(day, '%m-%d') AS birthday, min(day)::DATE AS next_birthday
    FROM range(DATE '2025-09-22', DATE '2034-01-01', INTERVAL 1 DAY) AS days(day)
    GROUP BY ALL
)
SELECT customer_id, next_birthday, (year(next_birthday) - year(birth_date))::INT AS turning_age,
       ventas_enero_2020, ventas_enero_2020 > 1500 AS qualifies,
       row_number() OVER (PARTITION BY next_birthday ORDER BY ventas_enero_2020 DESC, customer_id)::INT AS day_rank
FROM (${january_sellers})
JOIN upcoming ON birthday = strftime(birth_date, '%m-%d')
