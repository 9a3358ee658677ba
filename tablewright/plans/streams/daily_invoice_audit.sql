SELECT issued_on,
       count(*) AS n_rows,
       count(*) FILTER (i.buyer_id IS NULL) AS n_no_buyer,
       count(i.buyer_id) FILTER (b.buyer_id IS NULL) AS n_orphans,
       count(*) FILTER (total < 0) AS n_negative,
       count(*) FILTER (due_on < issued_on) AS n_bad_dates
FROM invoices AS i LEFT JOIN buyers AS b ON b.buyer_id = i.buyer_id
GROUP BY issued_on
