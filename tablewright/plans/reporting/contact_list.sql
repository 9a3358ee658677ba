SELECT buyer_id,
       nullif(trim(regexp_replace(buyer_name, '[ \t\r\n]+', ' ', 'g'), ' '), '') AS display_name,
       nullif(translate(trim(regexp_extract(email, '@([^@]*)$', 1), ' '),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS email_domain,
       [regexp_replace(entry, '[^0-9]', '', 'g') FOR entry IN phones IF regexp_matches(entry, '[0-9]')][1] AS phone,
       date_trunc('quarter', created_at)::DATE AS created_quarter,
       (DATE '2025-01-01' - created_at::DATE)::INTEGER AS age_days,
       CASE sign(balance) WHEN 1 THEN 'funded' WHEN -1 THEN 'overdrawn' WHEN 0 THEN 'even'
            ELSE 'unknown' END AS standing
FROM buyers
