SELECT product_id, sku, product_name, category, list_price, updated_at,
       count(*) OVER (PARTITION BY product_id) - 1 AS n_dropped
FROM products
QUALIFY row_number() OVER (
    PARTITION BY product_id
    ORDER BY updated_at DESC NULLS LAST, list_price DESC NULLS LAST, sku DESC NULLS LAST,
             product_name DESC NULLS LAST, category DESC NULLS LAST
) = 1
