WITH covering AS (SELECT * FROM price_periods WHERE valid_to IS NULL OR valid_to > valid_from)
SELECT ended.product_id, ended.valid_to AS gap_from, min(later.valid_from) AS gap_to
FROM covering AS ended
JOIN covering AS later ON later.product_id = ended.product_id AND later.valid_from > ended.valid_to
WHERE NOT EXISTS (
    SELECT 1 FROM covering AS other
    WHERE other.product_id = ended.product_id AND other.valid_from <= ended.valid_to
      AND ended.valid_to < coalesce(other.valid_to, DATE 'infinity')
)
GROUP BY ended.product_id, ended.valid_to
