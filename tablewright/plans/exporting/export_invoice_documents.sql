WITH lines AS (
    SELECT invoice_id,
           count(*) AS n,
           string_agg(
               '{"line_no":' || coalesce(line_no::TEXT, 'null')
               || ',"product_id":' || coalesce(product_id::TEXT, 'null')
               || ',"quantity":' || coalesce(quantity::TEXT, 'null')
               || ',"unit_price":' || coalesce(unit_price::TEXT, 'null')
               || ',"discount":' || coalesce(discount::TEXT, 'null') || '}',
               ',' ORDER BY line_no, product_id, quantity, unit_price, discount
           ) AS items
    FROM invoice_lines
    GROUP BY invoice_id
),
paid AS (
    SELECT invoice_id,
           count(*) AS n,
           string_agg(
               '{"payment_id":' || payment_id || ',"amount":' || coalesce(amount::TEXT, 'null') || '}',
               ',' ORDER BY payment_id
           ) AS items
    FROM (SELECT DISTINCT payment_id, invoice_id, amount FROM payments)
    GROUP BY invoice_id
)
SELECT invoice_id,
       '{"invoice_id":' || invoice_id
       || ',"invoice_no":' || coalesce(to_json(invoice_no)::TEXT, 'null')
       || ',"issued_on":' || coalesce('"' || issued_on || '"', 'null')
       || ',"total":' || coalesce(total::TEXT, 'null')
       || ',"note":' || coalesce(to_json(note)::TEXT, 'null')
       || ',"buyer":' || if(
           b.buyer_id IS NULL,
           'null',
           json_object('buyer_id', b.buyer_id, 'buyer_name', buyer_name, 'tax_no', tax_no)::TEXT
       )
       || ',"lines":[' || coalesce(lines.items, '')
       || '],"payments":[' || coalesce(paid.items, '') || ']}' AS body,
       coalesce(lines.n, 0) AS n_lines,
       coalesce(paid.n, 0) AS n_payments
FROM invoices i
LEFT JOIN buyers b ON b.buyer_id = i.buyer_id
LEFT JOIN lines USING (invoice_id)
LEFT JOIN paid USING (invoice_id)
