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
), d AS (
  SELECT "topic", "partition", "offset", "timestamp", b, rts AS rtimestamp, env_error,
         COALESCE(CASE WHEN regexp_full_match(substring(b, 1, 4), '[+-]?[0-9]+') THEN TRY_CAST(substring(b, 1, 4) AS INTEGER) END, 0) AS loja,
         COALESCE(CASE WHEN regexp_full_match(substring(b, 5, 2), '[+-]?[0-9]+') THEN TRY_CAST(substring(b, 5, 2) AS INTEGER) END, 0) AS rv,
         COALESCE(CASE WHEN regexp_full_match(substring(b, 7, 7), '[+-]?[0-9]+') THEN TRY_CAST(substring(b, 7, 7) AS INTEGER) END, 0) AS plu,
         COALESCE(CASE WHEN regexp_full_match(substring(b, 14, 5), '[+-]?[0-9]+') THEN TRY_CAST(substring(b, 14, 5) AS INTEGER) END, 0) AS fabricante,
         COALESCE(CASE WHEN regexp_full_match(substring(b, 19, 5), '[+-]?[0-9]+') THEN TRY_CAST(substring(b, 19, 5) AS INTEGER) END, 0) AS produto,
         regexp_replace(substring(b, 24, 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS politica_preco,
         COALESCE(CASE WHEN regexp_full_match(substring(b, 25, 8), '[+-]?[0-9]+') THEN TRY_CAST(substring(b, 25, 8) AS BIGINT) END, 0) AS data_fora_linha,
         CAST(round(CAST(CAST(COALESCE(CASE WHEN regexp_full_match(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END, CAST(0 AS FLOAT)) / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT) AS preco_venda_1_atu,
         COALESCE(CASE WHEN regexp_full_match(substring(b, 44, 8), '[+-]?[0-9]+') THEN TRY_CAST(substring(b, 44, 8) AS BIGINT) END, 0) AS data_validade_preco_venda_1_atu,
         CAST(round(CAST(CAST(COALESCE(CASE WHEN regexp_full_match(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END, CAST(0 AS FLOAT)) / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT) AS preco_venda_2_ant_1,
         COALESCE(CASE WHEN regexp_full_match(substring(b, 63, 8), '[+-]?[0-9]+') THEN TRY_CAST(substring(b, 63, 8) AS BIGINT) END, 0) AS dt_validade_preco_venda_2_ant_1,
         CAST(round(CAST(CAST(COALESCE(CASE WHEN regexp_full_match(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END, CAST(0 AS FLOAT)) / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT) AS preco_venda_3_ant_2,
         COALESCE(CASE WHEN regexp_full_match(substring(b, 82, 8), '[+-]?[0-9]+') THEN TRY_CAST(substring(b, 82, 8) AS BIGINT) END, 0) AS dt_validade_preco_venda_3_ant_2,
         CAST(round(CAST(CAST(COALESCE(CASE WHEN regexp_full_match(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END, CAST(0 AS FLOAT)) / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT) AS preco_sugestao_1_atu,
         COALESCE(CASE WHEN regexp_full_match(substring(b, 101, 8), '[+-]?[0-9]+') THEN TRY_CAST(substring(b, 101, 8) AS BIGINT) END, 0) AS dt_validade_preco_sugestao_1_atu,
         CAST(round(CAST(CAST(COALESCE(CASE WHEN regexp_full_match(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END, CAST(0 AS FLOAT)) / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT) AS preco_sugestao_2_ant_1,
         COALESCE(CASE WHEN regexp_full_match(substring(b, 120, 8), '[+-]?[0-9]+') THEN TRY_CAST(substring(b, 120, 8) AS BIGINT) END, 0) AS dt_validade_preco_sugestao_2_ant_1,
         CAST(round(CAST(CAST(COALESCE(CASE WHEN regexp_full_match(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END, CAST(0 AS FLOAT)) / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT) AS preco_sugestao_3_ant_2,
         COALESCE(CASE WHEN regexp_full_match(substring(b, 139, 8), '[+-]?[0-9]+') THEN TRY_CAST(substring(b, 139, 8) AS BIGINT) END, 0) AS dt_validade_preco_sugestao_3_ant_2,
         CAST(round(CAST(CAST(COALESCE(CASE WHEN regexp_full_match(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END, CAST(0 AS FLOAT)) / 10000 AS FLOAT) AS DOUBLE), 2) AS FLOAT) AS fator_calculo,
         COALESCE(CASE WHEN regexp_full_match(substring(b, 154, 7), '[+-]?[0-9]+') THEN TRY_CAST(substring(b, 154, 7) AS INTEGER) END, 0) AS plu_original,
         regexp_replace(substring(b, 161, 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS peso_variavel,
         regexp_replace(substring(b, 162, 238), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS filler,
         regexp_replace(substring(b, 400, 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS indicador_exclusao
  FROM s
), g AS (SELECT * FROM d WHERE env_error IS NULL),
a AS (SELECT loja, plu, "partition" AS ap, "offset" AS ao, rtimestamp AS ar FROM g
      QUALIFY row_number() OVER (PARTITION BY loja, plu ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1),
st AS (SELECT loja, plu, "partition" AS sp, "offset" AS so, rtimestamp AS sr FROM g
      QUALIFY row_number() OVER (PARTITION BY loja, plu ORDER BY rtimestamp DESC, "timestamp" DESC, "partition" DESC, "offset" DESC) = 1)
SELECT loja, plu, ap AS arrival_partition, ao AS arrival_offset, ar AS arrival_rtimestamp,
       sp AS stamp_partition, so AS stamp_offset, sr AS stamp_rtimestamp
FROM a JOIN st USING (loja, plu) WHERE ap <> sp OR ao <> so
