SELECT a.period_id AS first_id, b.period_id AS second_id, a.product_id,
       greatest(a.valid_from, b.valid_from) AS overlap_from,
       least(a.valid_to, b.valid_to) AS overlap_to
FROM price_periods AS a
JOIN price_periods AS b ON a.product_id = b.product_id AND a.period_id < b.period_id
WHERE overlap_to IS NULL OR overlap_from < overlap_to
