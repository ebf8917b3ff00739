WITH rows AS (
  SELECT false AS later, loja, plu, rtimestamp, preco_venda_1_atu AS price FROM price_catalog
  UNION ALL SELECT true, loja, plu, rtimestamp, preco_venda_1_atu FROM price_catalog_later
), newest AS (
  SELECT * FROM rows QUALIFY row_number() OVER (PARTITION BY later, loja, plu
    ORDER BY rtimestamp DESC, CASE WHEN isfinite(price) THEN price END DESC NULLS LAST) = 1
), usable AS (SELECT *, CAST(price AS DOUBLE) AS p FROM newest WHERE isfinite(price) AND price > 0)
SELECT CAST(a.loja AS BIGINT) AS loja, count(*) AS items, count_if(b.p > a.p) AS dearer, count_if(b.p < a.p) AS cheaper,
       100 * exp(avg(ln(b.p / a.p))) AS price_index
FROM usable a JOIN usable b USING (loja, plu) WHERE NOT a.later AND b.later GROUP BY a.loja
