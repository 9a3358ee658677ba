SELECT date_trunc('month', issued_on)::DATE AS issue_month, country,
       count(*) AS n_invoices,
       count(DISTINCT buyer_id) AS n_buyers,
       coalesce(sum(total), 0) AS total_sum,
       max(CASE WHEN recorded_at < '2024-07-01' THEN 0 WHEN recorded_at < '2024-10-01' THEN 1
                ELSE 2 END) AS last_load
FROM invoices
GROUP BY 1, 2
