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
), v AS (
  SELECT "topic", "partition", "offset",
         COALESCE(CASE WHEN regexp_full_match(substring(b, 1, 4), '[+-]?[0-9]+') THEN TRY_CAST(substring(b, 1, 4) AS INTEGER) END, 0) AS l_loja,
         COALESCE(CASE WHEN regexp_full_match(substring(b, 5, 2), '[+-]?[0-9]+') THEN TRY_CAST(substring(b, 5, 2) AS INTEGER) END, 0) AS l_rv,
         COALESCE(CASE WHEN regexp_full_match(substring(b, 7, 7), '[+-]?[0-9]+') THEN TRY_CAST(substring(b, 7, 7) AS INTEGER) END, 0) AS l_plu,
         COALESCE(CASE WHEN regexp_full_match(substring(b, 14, 5), '[+-]?[0-9]+') THEN TRY_CAST(substring(b, 14, 5) AS INTEGER) END, 0) AS l_fabricante,
         COALESCE(CASE WHEN regexp_full_match(substring(b, 19, 5), '[+-]?[0-9]+') THEN TRY_CAST(substring(b, 19, 5) AS INTEGER) END, 0) AS l_produto,
         regexp_replace(substring(b, 24, 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS l_politica_preco,
         COALESCE(CASE WHEN regexp_full_match(substring(b, 25, 8), '[+-]?[0-9]+') THEN TRY_CAST(substring(b, 25, 8) AS BIGINT) END, 0) AS l_data_fora_linha,
         CAST(round(CAST(CAST(COALESCE(CASE WHEN regexp_full_match(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END, CAST(0 AS FLOAT)) / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT) AS l_preco_venda_1_atu,
         COALESCE(CASE WHEN regexp_full_match(substring(b, 44, 8), '[+-]?[0-9]+') THEN TRY_CAST(substring(b, 44, 8) AS BIGINT) END, 0) AS l_data_validade_preco_venda_1_atu,
         CAST(round(CAST(CAST(COALESCE(CASE WHEN regexp_full_match(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END, CAST(0 AS FLOAT)) / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT) AS l_preco_venda_2_ant_1,
         COALESCE(CASE WHEN regexp_full_match(substring(b, 63, 8), '[+-]?[0-9]+') THEN TRY_CAST(substring(b, 63, 8) AS BIGINT) END, 0) AS l_dt_validade_preco_venda_2_ant_1,
         CAST(round(CAST(CAST(COALESCE(CASE WHEN regexp_full_match(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END, CAST(0 AS FLOAT)) / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT) AS l_preco_venda_3_ant_2,
         COALESCE(CASE WHEN regexp_full_match(substring(b, 82, 8), '[+-]?[0-9]+') THEN TRY_CAST(substring(b, 82, 8) AS BIGINT) END, 0) AS l_dt_validade_preco_venda_3_ant_2,
         CAST(round(CAST(CAST(COALESCE(CASE WHEN regexp_full_match(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END, CAST(0 AS FLOAT)) / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT) AS l_preco_sugestao_1_atu,
         COALESCE(CASE WHEN regexp_full_match(substring(b, 101, 8), '[+-]?[0-9]+') THEN TRY_CAST(substring(b, 101, 8) AS BIGINT) END, 0) AS l_dt_validade_preco_sugestao_1_atu,
         CAST(round(CAST(CAST(COALESCE(CASE WHEN regexp_full_match(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END, CAST(0 AS FLOAT)) / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT) AS l_preco_sugestao_2_ant_1,
         COALESCE(CASE WHEN regexp_full_match(substring(b, 120, 8), '[+-]?[0-9]+') THEN TRY_CAST(substring(b, 120, 8) AS BIGINT) END, 0) AS l_dt_validade_preco_sugestao_2_ant_1,
         CAST(round(CAST(CAST(COALESCE(CASE WHEN regexp_full_match(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END, CAST(0 AS FLOAT)) / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT) AS l_preco_sugestao_3_ant_2,
         COALESCE(CASE WHEN regexp_full_match(substring(b, 139, 8), '[+-]?[0-9]+') THEN TRY_CAST(substring(b, 139, 8) AS BIGINT) END, 0) AS l_dt_validade_preco_sugestao_3_ant_2,
         CAST(round(CAST(CAST(COALESCE(CASE WHEN regexp_full_match(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END, CAST(0 AS FLOAT)) / 10000 AS FLOAT) AS DOUBLE), 2) AS FLOAT) AS l_fator_calculo,
         COALESCE(CASE WHEN regexp_full_match(substring(b, 154, 7), '[+-]?[0-9]+') THEN TRY_CAST(substring(b, 154, 7) AS INTEGER) END, 0) AS l_plu_original,
         regexp_replace(substring(b, 161, 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS l_peso_variavel,
         regexp_replace(substring(b, 162, 238), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS l_filler,
         regexp_replace(substring(b, 400, 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS l_indicador_exclusao,
         CASE WHEN regexp_full_match(regexp_replace(substring(b, 1, 4), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 1, 4), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END AS s_loja,
         CASE WHEN regexp_full_match(regexp_replace(substring(b, 5, 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 5, 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END AS s_rv,
         CASE WHEN regexp_full_match(regexp_replace(substring(b, 7, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 7, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END AS s_plu,
         CASE WHEN regexp_full_match(regexp_replace(substring(b, 14, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 14, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END AS s_fabricante,
         CASE WHEN regexp_full_match(regexp_replace(substring(b, 19, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 19, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END AS s_produto,
         regexp_replace(substring(b, 24, 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s_politica_preco,
         CASE WHEN regexp_full_match(regexp_replace(substring(b, 25, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 25, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END AS s_data_fora_linha,
         CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT) AS s_preco_venda_1_atu,
         CASE WHEN regexp_full_match(regexp_replace(substring(b, 44, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 44, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END AS s_data_validade_preco_venda_1_atu,
         CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT) AS s_preco_venda_2_ant_1,
         CASE WHEN regexp_full_match(regexp_replace(substring(b, 63, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 63, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END AS s_dt_validade_preco_venda_2_ant_1,
         CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT) AS s_preco_venda_3_ant_2,
         CASE WHEN regexp_full_match(regexp_replace(substring(b, 82, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 82, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END AS s_dt_validade_preco_venda_3_ant_2,
         CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT) AS s_preco_sugestao_1_atu,
         CASE WHEN regexp_full_match(regexp_replace(substring(b, 101, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 101, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END AS s_dt_validade_preco_sugestao_1_atu,
         CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT) AS s_preco_sugestao_2_ant_1,
         CASE WHEN regexp_full_match(regexp_replace(substring(b, 120, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 120, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END AS s_dt_validade_preco_sugestao_2_ant_1,
         CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT) AS s_preco_sugestao_3_ant_2,
         CASE WHEN regexp_full_match(regexp_replace(substring(b, 139, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 139, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END AS s_dt_validade_preco_sugestao_3_ant_2,
         CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 10000 AS FLOAT) AS DOUBLE), 4) AS FLOAT) AS s_fator_calculo,
         CASE WHEN regexp_full_match(regexp_replace(substring(b, 154, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 154, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END AS s_plu_original,
         regexp_replace(substring(b, 161, 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s_peso_variavel,
         regexp_replace(substring(b, 162, 237), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s_filler,
         regexp_replace(substring(b, 399, 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s_indicador_exclusao
  FROM s WHERE env_error IS NULL
), ok AS (
  SELECT * FROM v WHERE NOT (s_loja IS NULL OR s_rv IS NULL OR s_plu IS NULL OR s_fabricante IS NULL OR s_produto IS NULL OR s_data_fora_linha IS NULL OR s_preco_venda_1_atu IS NULL OR s_data_validade_preco_venda_1_atu IS NULL OR s_preco_venda_2_ant_1 IS NULL OR s_dt_validade_preco_venda_2_ant_1 IS NULL OR s_preco_venda_3_ant_2 IS NULL OR s_dt_validade_preco_venda_3_ant_2 IS NULL OR s_preco_sugestao_1_atu IS NULL OR s_dt_validade_preco_sugestao_1_atu IS NULL OR s_preco_sugestao_2_ant_1 IS NULL OR s_dt_validade_preco_sugestao_2_ant_1 IS NULL OR s_preco_sugestao_3_ant_2 IS NULL OR s_dt_validade_preco_sugestao_3_ant_2 IS NULL OR s_fator_calculo IS NULL OR s_plu_original IS NULL)
)
SELECT "topic", "partition", "offset", 'loja' AS column_name FROM ok WHERE l_loja IS DISTINCT FROM s_loja
UNION ALL
SELECT "topic", "partition", "offset", 'rv' AS column_name FROM ok WHERE l_rv IS DISTINCT FROM s_rv
UNION ALL
SELECT "topic", "partition", "offset", 'plu' AS column_name FROM ok WHERE l_plu IS DISTINCT FROM s_plu
UNION ALL
SELECT "topic", "partition", "offset", 'fabricante' AS column_name FROM ok WHERE l_fabricante IS DISTINCT FROM s_fabricante
UNION ALL
SELECT "topic", "partition", "offset", 'produto' AS column_name FROM ok WHERE l_produto IS DISTINCT FROM s_produto
UNION ALL
SELECT "topic", "partition", "offset", 'politica_preco' AS column_name FROM ok WHERE l_politica_preco IS DISTINCT FROM s_politica_preco
UNION ALL
SELECT "topic", "partition", "offset", 'data_fora_linha' AS column_name FROM ok WHERE l_data_fora_linha IS DISTINCT FROM s_data_fora_linha
UNION ALL
SELECT "topic", "partition", "offset", 'preco_venda_1_atu' AS column_name FROM ok WHERE l_preco_venda_1_atu IS DISTINCT FROM s_preco_venda_1_atu
UNION ALL
SELECT "topic", "partition", "offset", 'data_validade_preco_venda_1_atu' AS column_name FROM ok WHERE l_data_validade_preco_venda_1_atu IS DISTINCT FROM s_data_validade_preco_venda_1_atu
UNION ALL
SELECT "topic", "partition", "offset", 'preco_venda_2_ant_1' AS column_name FROM ok WHERE l_preco_venda_2_ant_1 IS DISTINCT FROM s_preco_venda_2_ant_1
UNION ALL
SELECT "topic", "partition", "offset", 'dt_validade_preco_venda_2_ant_1' AS column_name FROM ok WHERE l_dt_validade_preco_venda_2_ant_1 IS DISTINCT FROM s_dt_validade_preco_venda_2_ant_1
UNION ALL
SELECT "topic", "partition", "offset", 'preco_venda_3_ant_2' AS column_name FROM ok WHERE l_preco_venda_3_ant_2 IS DISTINCT FROM s_preco_venda_3_ant_2
UNION ALL
SELECT "topic", "partition", "offset", 'dt_validade_preco_venda_3_ant_2' AS column_name FROM ok WHERE l_dt_validade_preco_venda_3_ant_2 IS DISTINCT FROM s_dt_validade_preco_venda_3_ant_2
UNION ALL
SELECT "topic", "partition", "offset", 'preco_sugestao_1_atu' AS column_name FROM ok WHERE l_preco_sugestao_1_atu IS DISTINCT FROM s_preco_sugestao_1_atu
UNION ALL
SELECT "topic", "partition", "offset", 'dt_validade_preco_sugestao_1_atu' AS column_name FROM ok WHERE l_dt_validade_preco_sugestao_1_atu IS DISTINCT FROM s_dt_validade_preco_sugestao_1_atu
UNION ALL
SELECT "topic", "partition", "offset", 'preco_sugestao_2_ant_1' AS column_name FROM ok WHERE l_preco_sugestao_2_ant_1 IS DISTINCT FROM s_preco_sugestao_2_ant_1
UNION ALL
SELECT "topic", "partition", "offset", 'dt_validade_preco_sugestao_2_ant_1' AS column_name FROM ok WHERE l_dt_validade_preco_sugestao_2_ant_1 IS DISTINCT FROM s_dt_validade_preco_sugestao_2_ant_1
UNION ALL
SELECT "topic", "partition", "offset", 'preco_sugestao_3_ant_2' AS column_name FROM ok WHERE l_preco_sugestao_3_ant_2 IS DISTINCT FROM s_preco_sugestao_3_ant_2
UNION ALL
SELECT "topic", "partition", "offset", 'dt_validade_preco_sugestao_3_ant_2' AS column_name FROM ok WHERE l_dt_validade_preco_sugestao_3_ant_2 IS DISTINCT FROM s_dt_validade_preco_sugestao_3_ant_2
UNION ALL
SELECT "topic", "partition", "offset", 'fator_calculo' AS column_name FROM ok WHERE l_fator_calculo IS DISTINCT FROM s_fator_calculo
UNION ALL
SELECT "topic", "partition", "offset", 'plu_original' AS column_name FROM ok WHERE l_plu_original IS DISTINCT FROM s_plu_original
UNION ALL
SELECT "topic", "partition", "offset", 'peso_variavel' AS column_name FROM ok WHERE l_peso_variavel IS DISTINCT FROM s_peso_variavel
UNION ALL
SELECT "topic", "partition", "offset", 'filler' AS column_name FROM ok WHERE l_filler IS DISTINCT FROM s_filler
UNION ALL
SELECT "topic", "partition", "offset", 'indicador_exclusao' AS column_name FROM ok WHERE l_indicador_exclusao IS DISTINCT FROM s_indicador_exclusao
