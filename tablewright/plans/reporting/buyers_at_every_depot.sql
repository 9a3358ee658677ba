SELECT buyer_id, country,
       (SELECT count(*) FROM depots AS d WHERE d.country = b.country) AS n_depots,
       (SELECT count(*) FROM invoices AS i JOIN depots USING (country, depot_code)
        WHERE i.buyer_id = b.buyer_id AND i.country = b.country) AS n_invoices
FROM buyers AS b
WHERE country IN (SELECT country FROM depots)
  AND NOT EXISTS (
      SELECT 1 FROM depots AS d
      WHERE d.country = b.country AND NOT EXISTS (
          SELECT 1 FROM invoices AS i
          WHERE i.buyer_id = b.buyer_id AND i.country = d.country AND i.depot_code = d.depot_code
      )
  )
