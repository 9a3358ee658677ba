WITH split AS (
    SELECT record_id,
           [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(raw_line || ',', '("([^"]|"")*"|[^",]*),', 1)] AS f
    FROM product_feed
    WHERE regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),){5}')
),
winners AS (
    SELECT f[1] AS sku, f[2] AS product_name, try_cast(f[4] AS DECIMAL(10, 2)) AS list_price
    FROM split
    WHERE f[1] IS NOT NULL
      AND regexp_full_match(f[4], '-?[0-9]{1,8}(\.[0-9]{1,2})?')
      AND regexp_full_match(f[5], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND f[5] NOT LIKE '0000%' AND try_cast(f[5] AS DATE) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY f[5] DESC, record_id DESC) = 1
)
SELECT p.product_id AS old_product_id, p.sku,
       coalesce(w.product_name, p.product_name) AS product_name,
       coalesce(w.list_price, p.list_price) AS list_price,
       if(coalesce(w.product_name, p.product_name) IS DISTINCT FROM p.product_name
          OR coalesce(w.list_price, p.list_price) IS DISTINCT FROM p.list_price,
          'updated', 'unchanged') AS action
FROM products AS p LEFT JOIN winners AS w ON p.sku = w.sku
UNION ALL
SELECT NULL, sku, product_name, list_price, 'inserted' FROM winners ANTI JOIN products USING (sku)
