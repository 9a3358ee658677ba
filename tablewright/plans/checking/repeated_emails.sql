SELECT translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS email_key,
       count(*) AS n_rows,
       count(DISTINCT email) AS n_spellings,
       min(buyer_id) AS first_buyer_id
FROM buyers
WHERE trim(email, ' ') <> ''
GROUP BY ALL
HAVING count(*) > 1
