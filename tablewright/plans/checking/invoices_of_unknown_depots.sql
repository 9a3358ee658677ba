SELECT invoice_id, country, depot_code
FROM invoices ANTI JOIN depots USING (country, depot_code)
WHERE country IS NOT NULL AND depot_code IS NOT NULL
