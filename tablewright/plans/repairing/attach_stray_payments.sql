WITH RECURSIVE once AS (
    SELECT DISTINCT payment_id, invoice_id, amount, paid_at FROM payments
), strays AS (
    FROM once ANTI JOIN invoices USING (invoice_id)
), debts AS (
    SELECT invoice_id, issued_on, (total - coalesce(sum(amount), 0))::DECIMAL(38,2) AS debt
    FROM invoices LEFT JOIN once USING (invoice_id)
    WHERE status IN ('open', 'paid') GROUP BY invoice_id, issued_on, total
), fitting AS MATERIALIZED (
    SELECT payment_id, d.invoice_id, debt,
           row_number() OVER (
               ORDER BY abs(amount - debt), paid_at, payment_id, issued_on, d.invoice_id
           ) AS place
    FROM strays JOIN debts d ON amount BETWEEN debt - 1 AND debt + 1
    WHERE amount > 0 AND debt > 0 AND paid_at::DATE - issued_on BETWEEN 0 AND 90
), matched(place, payments_taken, invoices_taken) AS (
    -- Take the first pair that is still free, one after the other.
    SELECT 0::BIGINT, []::BIGINT[], []::BIGINT[]
    UNION ALL
    SELECT f.place, list_append(payments_taken, payment_id), list_append(invoices_taken, invoice_id)
    FROM matched m JOIN fitting f ON f.place > m.place
    WHERE NOT list_contains(payments_taken, payment_id)
      AND NOT list_contains(invoices_taken, invoice_id)
    QUALIFY row_number() OVER (ORDER BY f.place) = 1
)
SELECT payment_id, amount, f.invoice_id AS matched_invoice_id, debt
FROM strays LEFT JOIN (FROM fitting SEMI JOIN matched USING (place)) f USING (payment_id)
