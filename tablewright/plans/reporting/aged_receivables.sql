WITH debts AS (
    SELECT buyer_id, DATE '2025-01-01' - due_on AS age, total - coalesce(sum(amount), 0) AS debt
    FROM invoices LEFT JOIN (SELECT DISTINCT * FROM payments) USING (invoice_id)
    WHERE status IN ('open', 'paid')
    GROUP BY invoice_id, buyer_id, due_on, total
    HAVING debt > 0
)
SELECT buyer_id, buyer_name, count(*) AS n_invoices,
       coalesce(sum(debt) FILTER (age <= 0 OR age IS NULL), 0) AS not_due,
       coalesce(sum(debt) FILTER (age BETWEEN 1 AND 30), 0) AS days_1_30,
       coalesce(sum(debt) FILTER (age BETWEEN 31 AND 90), 0) AS days_31_90,
       coalesce(sum(debt) FILTER (age > 90), 0) AS days_over_90
FROM debts LEFT JOIN buyers USING (buyer_id)
GROUP BY buyer_id, buyer_name
