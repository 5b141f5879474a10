WITH RECURSIVE scope AS (
    SELECT category_id FROM category WHERE name = 'Celulares y Smartphones'
    UNION
    SELECT child.category_id FROM category AS child JOIN scope ON child.parent_id = scope.category_id
), ranked AS (
    SELECT mes,
           row_number() OVER (
               PARTITION BY mes ORDER BY sum(value) DESC NULLS FIRST, sum(quantity) DESC, seller_id
           )::INT AS ranking,
           seller_id, count(*) AS cantidad_ventas, sum(quantity)::BIGINT AS cantidad_productos,
           sum(value) AS monto_total
    FROM (${live_item_sales})
    WHERE anio = 2020 AND currency = 'ARS' AND category_id IN (FROM scope)
    GROUP BY mes, seller_id
)
SELECT * FROM ranked
WHERE ranking <= 5 AND seller_id IN (SELECT customer_id FROM customer_account WHERE deleted_at IS NULL)
