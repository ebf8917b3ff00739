WITH o AS (
  SELECT loja, plu, max(rtimestamp) AS newest, list_sort(list(DISTINCT to_json(r))) AS found
  FROM (SELECT loja, plu, rtimestamp, r FROM price_catalog AS r) GROUP BY ALL
), n AS (
  SELECT loja, plu, max(rtimestamp) AS newest, list_sort(list(DISTINCT to_json(r))) AS found
  FROM (SELECT loja, plu, rtimestamp, r FROM price_catalog_later AS r) GROUP BY ALL
)
SELECT CAST(coalesce(o.loja, n.loja) AS BIGINT) AS loja, CAST(coalesce(o.plu, n.plu) AS BIGINT) AS plu,
       CASE WHEN o.loja IS NULL THEN 'inserted' WHEN n.loja IS NULL THEN 'removed' ELSE 'replaced' END AS change,
       o.newest AS old_rtimestamp, n.newest AS new_rtimestamp
FROM o FULL JOIN n ON o.loja = n.loja AND o.plu = n.plu
WHERE o.found IS DISTINCT FROM n.found
