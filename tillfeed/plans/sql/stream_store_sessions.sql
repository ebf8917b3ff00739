WITH e AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp",
         regexp_extract(decode(value), '^ac01_([^\n\r\x{85}\x{2028}\x{2029}]*)_m([^\n\r\x{85}\x{2028}\x{2029}]{14})\|([^\n\r\x{85}\x{2028}\x{2029}]{400})', ['source', 'stamp', 'body']) AS r
  FROM price_messages
), d AS (
  SELECT topic, "partition", "offset", "timestamp", r.body AS b,
         TRY_CAST(regexp_extract(r.stamp, '^[\x00-\x20]*([+-]?[0-9]+)[\x00-\x20]*$', 1) AS BIGINT) AS rtimestamp
  FROM e
), m AS (
  SELECT COALESCE(TRY_CAST(regexp_extract(substring(b, 1, 4), '^[+-]?[0-9]+$') AS INTEGER), 0) AS loja, "timestamp" AS t
  FROM d WHERE rtimestamp IS NOT NULL
), g AS (
  SELECT *, COALESCE(t - lag(t) OVER (PARTITION BY loja ORDER BY t) > INTERVAL 30 MINUTE, false) AS apart FROM m
), s AS (
  SELECT *, count_if(apart) OVER (PARTITION BY loja ORDER BY t) AS no FROM g
)
SELECT loja, min(t) AS session_start, max(t) AS session_end, count(*) AS messages FROM s GROUP BY loja, no
