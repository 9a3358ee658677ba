WITH split AS (
    SELECT record_id,
           regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),){5}') AS shaped,
           [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(raw_line || ',', '("([^"]|"")*"|[^",]*),', 1)] AS f
    FROM product_feed
    WHERE raw_line <> 'sku,product_name,category,list_price,changed_on'
),
vetted AS (
    SELECT record_id, f,
           CASE WHEN NOT shaped THEN 'shape'
                WHEN f[1] IS NULL THEN 'sku'
                WHEN NOT regexp_full_match(f[4], '-?[0-9]{1,8}(\.[0-9]{1,2})?') THEN 'price'
                WHEN NOT regexp_full_match(coalesce(f[5], ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     OR f[5] LIKE '0000%' OR try_cast(f[5] AS DATE) IS NULL THEN 'date'
           END AS problem
    FROM split
)
SELECT record_id, f[1] AS sku, f[2] AS product_name, f[3] AS category,
       try_cast(f[4] AS DECIMAL(10, 2)) AS list_price, try_cast(f[5] AS DATE) AS changed_on, problem
FROM vetted WHERE problem IS NULL
UNION ALL
SELECT record_id, NULL, NULL, NULL, NULL, NULL, problem FROM vetted WHERE problem IS NOT NULL
