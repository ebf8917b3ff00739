SELECT s.loja, s.plu, greatest(s.valid_from, g.valid_from) AS from_day,
       CASE WHEN s.valid_to IS NULL OR g.valid_to IS NULL THEN COALESCE(s.valid_to, g.valid_to)
            ELSE least(s.valid_to, g.valid_to) END AS to_day, s.price AS sale_price, g.price AS suggested_price
FROM price_timeline s JOIN price_timeline g USING (loja, plu)
WHERE s.kind = 'sale' AND g.kind = 'suggested' AND s.price > g.price
  AND (g.valid_to IS NULL OR s.valid_from < g.valid_to) AND (s.valid_to IS NULL OR g.valid_from < s.valid_to)
