SELECT invoice_id, line_no, l.product_id, shipped_on, unit_price, period_id, price AS list_price
FROM (SELECT *, row_number() OVER () AS line FROM invoice_lines) AS l
LEFT JOIN price_periods AS p
       ON p.product_id = l.product_id AND valid_from <= shipped_on
      AND shipped_on < coalesce(valid_to, DATE 'infinity')
QUALIFY row_number() OVER (PARTITION BY line ORDER BY valid_from DESC, period_id DESC) = 1
