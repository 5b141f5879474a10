SELECT coalesce(nullif(upper(trim(country, ' ')), ''), 'UNKNOWN') AS country,
       coalesce(nullif(upper(trim(state, ' ')), ''), 'UNKNOWN') AS state,
       year(sale.created_at)::INT AS order_year, currency,
       count(*) AS orders, count(DISTINCT buyer_id) AS buyers, sum(value) AS revenue
FROM (${paid_orders}) AS sale
LEFT JOIN (
    SELECT DISTINCT ON (customer_id) * FROM address WHERE is_primary AND deleted_at IS NULL ORDER BY address_id DESC
) ON customer_id = buyer_id
WHERE sale.created_at IS NOT NULL
GROUP BY 1, 2, 3, 4
