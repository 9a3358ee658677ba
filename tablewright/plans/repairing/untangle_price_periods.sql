WITH days AS (
    SELECT product_id, valid_from AS day FROM price_periods
    UNION SELECT product_id, valid_to FROM price_periods WHERE valid_to IS NOT NULL
),
winners AS (
    SELECT d.product_id, day, period_id, price
    FROM days AS d
    LEFT JOIN price_periods AS p
           ON p.product_id = d.product_id AND valid_from <= day
          AND day < coalesce(valid_to, DATE 'infinity')
    QUALIFY row_number() OVER (
        PARTITION BY d.product_id, day ORDER BY valid_from DESC, period_id DESC
    ) = 1
),
handovers AS (
    SELECT * FROM winners
    QUALIFY period_id IS DISTINCT FROM lag(period_id) OVER (PARTITION BY product_id ORDER BY day)
)
SELECT period_id, product_id, day AS valid_from,
       lead(day) OVER (PARTITION BY product_id ORDER BY day) AS valid_to, price
FROM handovers
QUALIFY period_id IS NOT NULL
