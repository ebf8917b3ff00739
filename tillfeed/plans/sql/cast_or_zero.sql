WITH m AS (
  SELECT DISTINCT "topic", "partition", "offset", "timestamp", value FROM price_messages
), e AS (
  SELECT "topic", "partition", "offset", "timestamp", decode(value) AS t,
         regexp_extract(decode(value), '^ac01_([^\n\r\x{85}\x{2028}\x{2029}]*)_m([^\n\r\x{85}\x{2028}\x{2029}]{14})\|([^\n\r\x{85}\x{2028}\x{2029}]{400})', 1) AS src,
         regexp_extract(decode(value), '^ac01_([^\n\r\x{85}\x{2028}\x{2029}]*)_m([^\n\r\x{85}\x{2028}\x{2029}]{14})\|([^\n\r\x{85}\x{2028}\x{2029}]{400})', 2) AS stamp,
         regexp_extract(decode(value), '^ac01_([^\n\r\x{85}\x{2028}\x{2029}]*)_m([^\n\r\x{85}\x{2028}\x{2029}]{14})\|([^\n\r\x{85}\x{2028}\x{2029}]{400})', 3) AS b
  FROM m
), s AS (
  SELECT *, CASE WHEN regexp_full_match(regexp_replace(stamp, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(stamp, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END AS rts,
         CASE WHEN t IS NULL THEN 'null_record' WHEN b = '' THEN 'bad_envelope'
              WHEN NOT regexp_full_match(regexp_replace(stamp, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') OR TRY_CAST(regexp_replace(stamp, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) IS NULL THEN 'bad_stamp' END AS env_error
  FROM e
), bb AS (SELECT "topic", "partition", "offset", b FROM s WHERE b <> '')
SELECT "topic", "partition", "offset", COALESCE(CASE WHEN regexp_full_match(substring(b, 1, 4), '[+-]?[0-9]+') THEN TRY_CAST(substring(b, 1, 4) AS INTEGER) END, 0) AS loja, COALESCE(CASE WHEN regexp_full_match(substring(b, 7, 7), '[+-]?[0-9]+') THEN TRY_CAST(substring(b, 7, 7) AS INTEGER) END, 0) AS plu, COALESCE(CASE WHEN regexp_full_match(substring(b, 14, 5), '[+-]?[0-9]+') THEN TRY_CAST(substring(b, 14, 5) AS INTEGER) END, 0) AS fabricante, COALESCE(CASE WHEN regexp_full_match(substring(b, 25, 8), '[+-]?[0-9]+') THEN TRY_CAST(substring(b, 25, 8) AS BIGINT) END, 0) AS data_fora_linha, COALESCE(CASE WHEN regexp_full_match(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END, CAST(0 AS FLOAT)) AS preco_venda_1_atu, COALESCE(CASE WHEN regexp_full_match(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END, CAST(0 AS FLOAT)) AS fator_calculo FROM bb
