WITH e AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp",
         regexp_extract(decode(value), '^ac01_([^\n\r\x{85}\x{2028}\x{2029}]*)_m([^\n\r\x{85}\x{2028}\x{2029}]{14})\|([^\n\r\x{85}\x{2028}\x{2029}]{400})', ['source', 'stamp', 'body']) AS r
  FROM price_messages
), d AS (
  SELECT topic, "partition", "offset", "timestamp", r.body AS b,
         TRY_CAST(regexp_extract(r.stamp, '^[\x00-\x20]*([+-]?[0-9]+)[\x00-\x20]*$', 1) AS BIGINT) AS rtimestamp
  FROM e
), slots AS (
  SELECT unnest(['sale', 'sale', 'sale', 'suggested', 'suggested', 'suggested']) AS kind, unnest([1, 2, 3, 1, 2, 3]) AS slot,
         unnest([33, 52, 71, 90, 109, 128]) AS pos
), stated AS (
  SELECT COALESCE(TRY_CAST(regexp_extract(substring(b, 1, 4), '^[+-]?[0-9]+$') AS INTEGER), 0) AS loja,
         COALESCE(TRY_CAST(regexp_extract(substring(b, 7, 7), '^[+-]?[0-9]+$') AS INTEGER), 0) AS plu, kind, slot,
         CAST(round(CAST(CAST(COALESCE(TRY_CAST(regexp_extract(substring(b, pos, 11), '^[\x00-\x20]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\x00-\x20]*$', 1) AS FLOAT), 0) / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT) AS price,
         COALESCE(TRY_CAST(regexp_extract(substring(b, pos + 11, 8), '^[+-]?[0-9]+$') AS BIGINT), 0) AS day, rtimestamp, true AS sent, "timestamp", "partition", "offset"
  FROM d, slots WHERE rtimestamp IS NOT NULL
  UNION ALL
  SELECT loja, plu, kind, slot,
         [preco_venda_1_atu, preco_venda_2_ant_1, preco_venda_3_ant_2,
          preco_sugestao_1_atu, preco_sugestao_2_ant_1, preco_sugestao_3_ant_2][(pos - 14) // 19],
         [data_validade_preco_venda_1_atu, dt_validade_preco_venda_2_ant_1, dt_validade_preco_venda_3_ant_2,
          dt_validade_preco_sugestao_1_atu, dt_validade_preco_sugestao_2_ant_1, dt_validade_preco_sugestao_3_ant_2][(pos - 14) // 19],
         rtimestamp, false, NULL, NULL, NULL
  FROM price_catalog, slots
), real AS (
  SELECT * REPLACE (CAST(try_strptime(lpad(CAST(day AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE) AS day)
  FROM stated WHERE price > 0 AND isfinite(price) AND day BETWEEN 10101 AND 99991231
), newest AS (
  SELECT * FROM real WHERE day IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY loja, plu, kind, day ORDER BY rtimestamp DESC, sent DESC, "timestamp" DESC NULLS LAST,
                             "partition" DESC NULLS LAST, "offset" DESC NULLS LAST, slot, price DESC) = 1
), changes AS (
  SELECT * FROM newest QUALIFY lag(price) OVER (PARTITION BY loja, plu, kind ORDER BY day) IS DISTINCT FROM price
)
SELECT loja, plu, kind, day AS valid_from, lead(day) OVER (PARTITION BY loja, plu, kind ORDER BY day) AS valid_to, price FROM changes
