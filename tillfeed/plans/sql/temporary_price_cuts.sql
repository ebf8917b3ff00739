WITH e AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp",
         regexp_extract(decode(value), '^ac01_([^\n\r\x{85}\x{2028}\x{2029}]*)_m([^\n\r\x{85}\x{2028}\x{2029}]{14})\|([^\n\r\x{85}\x{2028}\x{2029}]{400})', ['source', 'stamp', 'body']) AS r
  FROM price_messages
), d AS (
  SELECT topic, "partition", "offset", "timestamp", r.body AS b,
         TRY_CAST(regexp_extract(r.stamp, '^[\x00-\x20]*([+-]?[0-9]+)[\x00-\x20]*$', 1) AS BIGINT) AS rtimestamp
  FROM e
), p AS (
  SELECT COALESCE(TRY_CAST(regexp_extract(substring(b, 1, 4), '^[+-]?[0-9]+$') AS INTEGER), 0) AS loja,
         COALESCE(TRY_CAST(regexp_extract(substring(b, 7, 7), '^[+-]?[0-9]+$') AS INTEGER), 0) AS plu, rtimestamp, "timestamp", "partition", "offset",
         CAST(round(CAST(CAST(COALESCE(TRY_CAST(regexp_extract(substring(b, 33, 11), '^[\x00-\x20]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\x00-\x20]*$', 1) AS FLOAT), 0) / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT) AS price
  FROM d WHERE rtimestamp IS NOT NULL
), n AS (
  SELECT *, row_number() OVER w AS no, lag(price) OVER w AS previous, max(price) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high
  FROM p WHERE price > 0 WINDOW w AS (PARTITION BY loja, plu ORDER BY rtimestamp, "timestamp", "partition", "offset")
), o AS (
  SELECT *, (SELECT min(x.no) FROM n x WHERE x.loja = n.loja AND x.plu = n.plu AND x.no > n.no AND x.price >= n.previous) AS back
  FROM n WHERE price < previous AND previous = high
)
SELECT loja, plu, previous AS regular_price,
       (SELECT min(x.price) FROM n x WHERE x.loja = o.loja AND x.plu = o.plu AND x.no >= o.no AND (o.back IS NULL OR x.no < o.back)) AS lowest_price,
       rtimestamp AS started, (SELECT x.rtimestamp FROM n x WHERE x.loja = o.loja AND x.plu = o.plu AND x.no = o.back) AS ended
FROM o
