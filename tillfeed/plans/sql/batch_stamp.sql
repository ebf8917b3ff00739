WITH l AS (
  SELECT file_name, line_number, line, regexp_extract(line, '^[^\n\r\x{85}\x{2028}\x{2029}]*') AS b,
         length(regexp_extract(line, '^[^\n\r\x{85}\x{2028}\x{2029}]*')) AS L,
         TRY_CAST(regexp_extract(file_name, '_m([0-9]{14})', 1) AS BIGINT) AS rtimestamp
  FROM price_lines
), ld AS (
  SELECT file_name, line_number, L, rtimestamp,
         CASE WHEN L < 162 THEN 0 ELSE COALESCE(CASE WHEN regexp_full_match(substring(b, 1, 4), '[+-]?[0-9]+') THEN TRY_CAST(substring(b, 1, 4) AS INTEGER) END, 0) END AS loja, CASE WHEN L < 162 THEN 0 ELSE COALESCE(CASE WHEN regexp_full_match(substring(b, 5, 2), '[+-]?[0-9]+') THEN TRY_CAST(substring(b, 5, 2) AS INTEGER) END, 0) END AS rv, CASE WHEN L < 162 THEN 0 ELSE COALESCE(CASE WHEN regexp_full_match(substring(b, 7, 7), '[+-]?[0-9]+') THEN TRY_CAST(substring(b, 7, 7) AS INTEGER) END, 0) END AS plu, CASE WHEN L < 162 THEN 0 ELSE COALESCE(CASE WHEN regexp_full_match(substring(b, 14, 5), '[+-]?[0-9]+') THEN TRY_CAST(substring(b, 14, 5) AS INTEGER) END, 0) END AS fabricante, CASE WHEN L < 162 THEN 0 ELSE COALESCE(CASE WHEN regexp_full_match(substring(b, 19, 5), '[+-]?[0-9]+') THEN TRY_CAST(substring(b, 19, 5) AS INTEGER) END, 0) END AS produto, CASE WHEN L < 162 THEN '' ELSE regexp_replace(substring(b, 24, 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS politica_preco, CASE WHEN L < 162 THEN 0 ELSE COALESCE(CASE WHEN regexp_full_match(substring(b, 25, 8), '[+-]?[0-9]+') THEN TRY_CAST(substring(b, 25, 8) AS BIGINT) END, 0) END AS data_fora_linha, CASE WHEN L < 162 THEN 0 ELSE CAST(round(CAST(CAST(COALESCE(CASE WHEN regexp_full_match(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END, CAST(0 AS FLOAT)) / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT) END AS preco_venda_1_atu, CASE WHEN L < 162 THEN 0 ELSE COALESCE(CASE WHEN regexp_full_match(substring(b, 44, 8), '[+-]?[0-9]+') THEN TRY_CAST(substring(b, 44, 8) AS BIGINT) END, 0) END AS data_validade_preco_venda_1_atu, CASE WHEN L < 162 THEN 0 ELSE CAST(round(CAST(CAST(COALESCE(CASE WHEN regexp_full_match(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END, CAST(0 AS FLOAT)) / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT) END AS preco_venda_2_ant_1, CASE WHEN L < 162 THEN 0 ELSE COALESCE(CASE WHEN regexp_full_match(substring(b, 63, 8), '[+-]?[0-9]+') THEN TRY_CAST(substring(b, 63, 8) AS BIGINT) END, 0) END AS dt_validade_preco_venda_2_ant_1, CASE WHEN L < 162 THEN 0 ELSE CAST(round(CAST(CAST(COALESCE(CASE WHEN regexp_full_match(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END, CAST(0 AS FLOAT)) / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT) END AS preco_venda_3_ant_2, CASE WHEN L < 162 THEN 0 ELSE COALESCE(CASE WHEN regexp_full_match(substring(b, 82, 8), '[+-]?[0-9]+') THEN TRY_CAST(substring(b, 82, 8) AS BIGINT) END, 0) END AS dt_validade_preco_venda_3_ant_2, CASE WHEN L < 162 THEN 0 ELSE CAST(round(CAST(CAST(COALESCE(CASE WHEN regexp_full_match(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END, CAST(0 AS FLOAT)) / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT) END AS preco_sugestao_1_atu, CASE WHEN L < 162 THEN 0 ELSE COALESCE(CASE WHEN regexp_full_match(substring(b, 101, 8), '[+-]?[0-9]+') THEN TRY_CAST(substring(b, 101, 8) AS BIGINT) END, 0) END AS dt_validade_preco_sugestao_1_atu, CASE WHEN L < 162 THEN 0 ELSE CAST(round(CAST(CAST(COALESCE(CASE WHEN regexp_full_match(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END, CAST(0 AS FLOAT)) / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT) END AS preco_sugestao_2_ant_1, CASE WHEN L < 162 THEN 0 ELSE COALESCE(CASE WHEN regexp_full_match(substring(b, 120, 8), '[+-]?[0-9]+') THEN TRY_CAST(substring(b, 120, 8) AS BIGINT) END, 0) END AS dt_validade_preco_sugestao_2_ant_1, CASE WHEN L < 162 THEN 0 ELSE CAST(round(CAST(CAST(COALESCE(CASE WHEN regexp_full_match(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END, CAST(0 AS FLOAT)) / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT) END AS preco_sugestao_3_ant_2, CASE WHEN L < 162 THEN 0 ELSE COALESCE(CASE WHEN regexp_full_match(substring(b, 139, 8), '[+-]?[0-9]+') THEN TRY_CAST(substring(b, 139, 8) AS BIGINT) END, 0) END AS dt_validade_preco_sugestao_3_ant_2, CASE WHEN L < 162 THEN 0 ELSE CAST(round(CAST(CAST(COALESCE(CASE WHEN regexp_full_match(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END, CAST(0 AS FLOAT)) / 10000 AS FLOAT) AS DOUBLE), 2) AS FLOAT) END AS fator_calculo, CASE WHEN L < 162 THEN 0 ELSE COALESCE(CASE WHEN regexp_full_match(substring(b, 154, 7), '[+-]?[0-9]+') THEN TRY_CAST(substring(b, 154, 7) AS INTEGER) END, 0) END AS plu_original, CASE WHEN L < 162 THEN '' ELSE regexp_replace(substring(b, 161, 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS peso_variavel, CASE WHEN L < 162 THEN '' ELSE regexp_replace(substring(b, 162, greatest((L + -1) - 162 + 1, 0)), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS filler, CASE WHEN L < 162 THEN '' ELSE regexp_replace(substring(b, (L + 0), greatest((L + 0) - (L + 0) + 1, 0)), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS indicador_exclusao
  FROM l
)
SELECT file_name, line_number, loja, rv, plu, fabricante, produto, politica_preco, data_fora_linha, preco_venda_1_atu, data_validade_preco_venda_1_atu, preco_venda_2_ant_1, dt_validade_preco_venda_2_ant_1, preco_venda_3_ant_2, dt_validade_preco_venda_3_ant_2, preco_sugestao_1_atu, dt_validade_preco_sugestao_1_atu, preco_sugestao_2_ant_1, dt_validade_preco_sugestao_2_ant_1, preco_sugestao_3_ant_2, dt_validade_preco_sugestao_3_ant_2, fator_calculo, plu_original, peso_variavel, filler, indicador_exclusao, rtimestamp FROM ld
