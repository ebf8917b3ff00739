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
  SELECT "topic", "partition", "offset", "timestamp", rts AS rtimestamp, env_error,
         CASE WHEN regexp_full_match(regexp_replace(substring(b, 1, 4), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 1, 4), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END AS loja,
         CASE WHEN regexp_full_match(regexp_replace(substring(b, 5, 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 5, 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END AS rv,
         CASE WHEN regexp_full_match(regexp_replace(substring(b, 7, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 7, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END AS plu,
         CASE WHEN regexp_full_match(regexp_replace(substring(b, 14, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 14, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END AS fabricante,
         CASE WHEN regexp_full_match(regexp_replace(substring(b, 19, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 19, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END AS produto,
         regexp_replace(substring(b, 24, 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS politica_preco,
         CASE WHEN regexp_full_match(regexp_replace(substring(b, 25, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 25, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END AS data_fora_linha,
         CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT) AS preco_venda_1_atu,
         CASE WHEN regexp_full_match(regexp_replace(substring(b, 44, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 44, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END AS data_validade_preco_venda_1_atu,
         CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT) AS preco_venda_2_ant_1,
         CASE WHEN regexp_full_match(regexp_replace(substring(b, 63, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 63, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END AS dt_validade_preco_venda_2_ant_1,
         CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT) AS preco_venda_3_ant_2,
         CASE WHEN regexp_full_match(regexp_replace(substring(b, 82, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 82, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END AS dt_validade_preco_venda_3_ant_2,
         CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT) AS preco_sugestao_1_atu,
         CASE WHEN regexp_full_match(regexp_replace(substring(b, 101, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 101, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END AS dt_validade_preco_sugestao_1_atu,
         CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT) AS preco_sugestao_2_ant_1,
         CASE WHEN regexp_full_match(regexp_replace(substring(b, 120, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 120, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END AS dt_validade_preco_sugestao_2_ant_1,
         CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT) AS preco_sugestao_3_ant_2,
         CASE WHEN regexp_full_match(regexp_replace(substring(b, 139, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 139, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END AS dt_validade_preco_sugestao_3_ant_2,
         CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 10000 AS FLOAT) AS DOUBLE), 4) AS FLOAT) AS fator_calculo,
         CASE WHEN regexp_full_match(regexp_replace(substring(b, 154, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 154, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END AS plu_original,
         regexp_replace(substring(b, 161, 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS peso_variavel,
         regexp_replace(substring(b, 162, 237), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS filler,
         regexp_replace(substring(b, 399, 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS indicador_exclusao
  FROM s
), w AS (
  SELECT * FROM d WHERE env_error IS NULL AND NOT (loja IS NULL OR rv IS NULL OR plu IS NULL OR fabricante IS NULL OR produto IS NULL OR data_fora_linha IS NULL OR preco_venda_1_atu IS NULL OR data_validade_preco_venda_1_atu IS NULL OR preco_venda_2_ant_1 IS NULL OR dt_validade_preco_venda_2_ant_1 IS NULL OR preco_venda_3_ant_2 IS NULL OR dt_validade_preco_venda_3_ant_2 IS NULL OR preco_sugestao_1_atu IS NULL OR dt_validade_preco_sugestao_1_atu IS NULL OR preco_sugestao_2_ant_1 IS NULL OR dt_validade_preco_sugestao_2_ant_1 IS NULL OR preco_sugestao_3_ant_2 IS NULL OR dt_validade_preco_sugestao_3_ant_2 IS NULL OR fator_calculo IS NULL OR plu_original IS NULL)
  QUALIFY row_number() OVER (PARTITION BY loja, plu ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
)
SELECT c.* FROM price_catalog c ANTI JOIN w USING (loja, plu)
UNION ALL
SELECT rtimestamp, loja, rv, plu, fabricante, produto, politica_preco, data_fora_linha, preco_venda_1_atu, data_validade_preco_venda_1_atu, preco_venda_2_ant_1, dt_validade_preco_venda_2_ant_1, preco_venda_3_ant_2, dt_validade_preco_venda_3_ant_2, preco_sugestao_1_atu, dt_validade_preco_sugestao_1_atu, preco_sugestao_2_ant_1, dt_validade_preco_sugestao_2_ant_1, preco_sugestao_3_ant_2, dt_validade_preco_sugestao_3_ant_2, fator_calculo, plu_original, peso_variavel, filler, indicador_exclusao FROM w
