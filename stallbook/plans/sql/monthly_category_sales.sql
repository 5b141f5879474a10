SELECT * EXCLUDE (ranking) FROM (${phone_sales_ranking}) WHERE anio = 2020
