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
SELECT 'loja' AS column_name, count(*) AS bodies, count(*) FILTER (WHERE regexp_full_match(substring(b, 1, 4), ' +')) AS blank,
  count(*) FILTER (WHERE NOT regexp_full_match(substring(b, 1, 4), ' +') AND NOT COALESCE((regexp_full_match(substring(b, 1, 4), '[+-]?[0-9]+') AND TRY_CAST(substring(b, 1, 4) AS INTEGER) IS NOT NULL), false)) AS lenient_invalid,
  count(*) FILTER (WHERE (CASE WHEN regexp_full_match(regexp_replace(substring(b, 1, 4), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 1, 4), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL) AS strict_invalid FROM bb
UNION ALL
SELECT 'rv' AS column_name, count(*) AS bodies, count(*) FILTER (WHERE regexp_full_match(substring(b, 5, 2), ' +')) AS blank,
  count(*) FILTER (WHERE NOT regexp_full_match(substring(b, 5, 2), ' +') AND NOT COALESCE((regexp_full_match(substring(b, 5, 2), '[+-]?[0-9]+') AND TRY_CAST(substring(b, 5, 2) AS INTEGER) IS NOT NULL), false)) AS lenient_invalid,
  count(*) FILTER (WHERE (CASE WHEN regexp_full_match(regexp_replace(substring(b, 5, 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 5, 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL) AS strict_invalid FROM bb
UNION ALL
SELECT 'plu' AS column_name, count(*) AS bodies, count(*) FILTER (WHERE regexp_full_match(substring(b, 7, 7), ' +')) AS blank,
  count(*) FILTER (WHERE NOT regexp_full_match(substring(b, 7, 7), ' +') AND NOT COALESCE((regexp_full_match(substring(b, 7, 7), '[+-]?[0-9]+') AND TRY_CAST(substring(b, 7, 7) AS INTEGER) IS NOT NULL), false)) AS lenient_invalid,
  count(*) FILTER (WHERE (CASE WHEN regexp_full_match(regexp_replace(substring(b, 7, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 7, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL) AS strict_invalid FROM bb
UNION ALL
SELECT 'fabricante' AS column_name, count(*) AS bodies, count(*) FILTER (WHERE regexp_full_match(substring(b, 14, 5), ' +')) AS blank,
  count(*) FILTER (WHERE NOT regexp_full_match(substring(b, 14, 5), ' +') AND NOT COALESCE((regexp_full_match(substring(b, 14, 5), '[+-]?[0-9]+') AND TRY_CAST(substring(b, 14, 5) AS INTEGER) IS NOT NULL), false)) AS lenient_invalid,
  count(*) FILTER (WHERE (CASE WHEN regexp_full_match(regexp_replace(substring(b, 14, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 14, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL) AS strict_invalid FROM bb
UNION ALL
SELECT 'produto' AS column_name, count(*) AS bodies, count(*) FILTER (WHERE regexp_full_match(substring(b, 19, 5), ' +')) AS blank,
  count(*) FILTER (WHERE NOT regexp_full_match(substring(b, 19, 5), ' +') AND NOT COALESCE((regexp_full_match(substring(b, 19, 5), '[+-]?[0-9]+') AND TRY_CAST(substring(b, 19, 5) AS INTEGER) IS NOT NULL), false)) AS lenient_invalid,
  count(*) FILTER (WHERE (CASE WHEN regexp_full_match(regexp_replace(substring(b, 19, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 19, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL) AS strict_invalid FROM bb
UNION ALL
SELECT 'data_fora_linha' AS column_name, count(*) AS bodies, count(*) FILTER (WHERE regexp_full_match(substring(b, 25, 8), ' +')) AS blank,
  count(*) FILTER (WHERE NOT regexp_full_match(substring(b, 25, 8), ' +') AND NOT COALESCE((regexp_full_match(substring(b, 25, 8), '[+-]?[0-9]+') AND TRY_CAST(substring(b, 25, 8) AS BIGINT) IS NOT NULL), false)) AS lenient_invalid,
  count(*) FILTER (WHERE (CASE WHEN regexp_full_match(regexp_replace(substring(b, 25, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 25, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL) AS strict_invalid FROM bb
UNION ALL
SELECT 'preco_venda_1_atu' AS column_name, count(*) AS bodies, count(*) FILTER (WHERE regexp_full_match(substring(b, 33, 11), ' +')) AS blank,
  count(*) FILTER (WHERE NOT regexp_full_match(substring(b, 33, 11), ' +') AND NOT COALESCE((regexp_full_match(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT))), false)) AS lenient_invalid,
  count(*) FILTER (WHERE (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL) AS strict_invalid FROM bb
UNION ALL
SELECT 'data_validade_preco_venda_1_atu' AS column_name, count(*) AS bodies, count(*) FILTER (WHERE regexp_full_match(substring(b, 44, 8), ' +')) AS blank,
  count(*) FILTER (WHERE NOT regexp_full_match(substring(b, 44, 8), ' +') AND NOT COALESCE((regexp_full_match(substring(b, 44, 8), '[+-]?[0-9]+') AND TRY_CAST(substring(b, 44, 8) AS BIGINT) IS NOT NULL), false)) AS lenient_invalid,
  count(*) FILTER (WHERE (CASE WHEN regexp_full_match(regexp_replace(substring(b, 44, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 44, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL) AS strict_invalid FROM bb
UNION ALL
SELECT 'preco_venda_2_ant_1' AS column_name, count(*) AS bodies, count(*) FILTER (WHERE regexp_full_match(substring(b, 52, 11), ' +')) AS blank,
  count(*) FILTER (WHERE NOT regexp_full_match(substring(b, 52, 11), ' +') AND NOT COALESCE((regexp_full_match(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT))), false)) AS lenient_invalid,
  count(*) FILTER (WHERE (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL) AS strict_invalid FROM bb
UNION ALL
SELECT 'dt_validade_preco_venda_2_ant_1' AS column_name, count(*) AS bodies, count(*) FILTER (WHERE regexp_full_match(substring(b, 63, 8), ' +')) AS blank,
  count(*) FILTER (WHERE NOT regexp_full_match(substring(b, 63, 8), ' +') AND NOT COALESCE((regexp_full_match(substring(b, 63, 8), '[+-]?[0-9]+') AND TRY_CAST(substring(b, 63, 8) AS BIGINT) IS NOT NULL), false)) AS lenient_invalid,
  count(*) FILTER (WHERE (CASE WHEN regexp_full_match(regexp_replace(substring(b, 63, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 63, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL) AS strict_invalid FROM bb
UNION ALL
SELECT 'preco_venda_3_ant_2' AS column_name, count(*) AS bodies, count(*) FILTER (WHERE regexp_full_match(substring(b, 71, 11), ' +')) AS blank,
  count(*) FILTER (WHERE NOT regexp_full_match(substring(b, 71, 11), ' +') AND NOT COALESCE((regexp_full_match(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT))), false)) AS lenient_invalid,
  count(*) FILTER (WHERE (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL) AS strict_invalid FROM bb
UNION ALL
SELECT 'dt_validade_preco_venda_3_ant_2' AS column_name, count(*) AS bodies, count(*) FILTER (WHERE regexp_full_match(substring(b, 82, 8), ' +')) AS blank,
  count(*) FILTER (WHERE NOT regexp_full_match(substring(b, 82, 8), ' +') AND NOT COALESCE((regexp_full_match(substring(b, 82, 8), '[+-]?[0-9]+') AND TRY_CAST(substring(b, 82, 8) AS BIGINT) IS NOT NULL), false)) AS lenient_invalid,
  count(*) FILTER (WHERE (CASE WHEN regexp_full_match(regexp_replace(substring(b, 82, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 82, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL) AS strict_invalid FROM bb
UNION ALL
SELECT 'preco_sugestao_1_atu' AS column_name, count(*) AS bodies, count(*) FILTER (WHERE regexp_full_match(substring(b, 90, 11), ' +')) AS blank,
  count(*) FILTER (WHERE NOT regexp_full_match(substring(b, 90, 11), ' +') AND NOT COALESCE((regexp_full_match(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT))), false)) AS lenient_invalid,
  count(*) FILTER (WHERE (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL) AS strict_invalid FROM bb
UNION ALL
SELECT 'dt_validade_preco_sugestao_1_atu' AS column_name, count(*) AS bodies, count(*) FILTER (WHERE regexp_full_match(substring(b, 101, 8), ' +')) AS blank,
  count(*) FILTER (WHERE NOT regexp_full_match(substring(b, 101, 8), ' +') AND NOT COALESCE((regexp_full_match(substring(b, 101, 8), '[+-]?[0-9]+') AND TRY_CAST(substring(b, 101, 8) AS BIGINT) IS NOT NULL), false)) AS lenient_invalid,
  count(*) FILTER (WHERE (CASE WHEN regexp_full_match(regexp_replace(substring(b, 101, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 101, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL) AS strict_invalid FROM bb
UNION ALL
SELECT 'preco_sugestao_2_ant_1' AS column_name, count(*) AS bodies, count(*) FILTER (WHERE regexp_full_match(substring(b, 109, 11), ' +')) AS blank,
  count(*) FILTER (WHERE NOT regexp_full_match(substring(b, 109, 11), ' +') AND NOT COALESCE((regexp_full_match(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT))), false)) AS lenient_invalid,
  count(*) FILTER (WHERE (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL) AS strict_invalid FROM bb
UNION ALL
SELECT 'dt_validade_preco_sugestao_2_ant_1' AS column_name, count(*) AS bodies, count(*) FILTER (WHERE regexp_full_match(substring(b, 120, 8), ' +')) AS blank,
  count(*) FILTER (WHERE NOT regexp_full_match(substring(b, 120, 8), ' +') AND NOT COALESCE((regexp_full_match(substring(b, 120, 8), '[+-]?[0-9]+') AND TRY_CAST(substring(b, 120, 8) AS BIGINT) IS NOT NULL), false)) AS lenient_invalid,
  count(*) FILTER (WHERE (CASE WHEN regexp_full_match(regexp_replace(substring(b, 120, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 120, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL) AS strict_invalid FROM bb
UNION ALL
SELECT 'preco_sugestao_3_ant_2' AS column_name, count(*) AS bodies, count(*) FILTER (WHERE regexp_full_match(substring(b, 128, 11), ' +')) AS blank,
  count(*) FILTER (WHERE NOT regexp_full_match(substring(b, 128, 11), ' +') AND NOT COALESCE((regexp_full_match(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT))), false)) AS lenient_invalid,
  count(*) FILTER (WHERE (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL) AS strict_invalid FROM bb
UNION ALL
SELECT 'dt_validade_preco_sugestao_3_ant_2' AS column_name, count(*) AS bodies, count(*) FILTER (WHERE regexp_full_match(substring(b, 139, 8), ' +')) AS blank,
  count(*) FILTER (WHERE NOT regexp_full_match(substring(b, 139, 8), ' +') AND NOT COALESCE((regexp_full_match(substring(b, 139, 8), '[+-]?[0-9]+') AND TRY_CAST(substring(b, 139, 8) AS BIGINT) IS NOT NULL), false)) AS lenient_invalid,
  count(*) FILTER (WHERE (CASE WHEN regexp_full_match(regexp_replace(substring(b, 139, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 139, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL) AS strict_invalid FROM bb
UNION ALL
SELECT 'fator_calculo' AS column_name, count(*) AS bodies, count(*) FILTER (WHERE regexp_full_match(substring(b, 147, 7), ' +')) AS blank,
  count(*) FILTER (WHERE NOT regexp_full_match(substring(b, 147, 7), ' +') AND NOT COALESCE((regexp_full_match(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT))), false)) AS lenient_invalid,
  count(*) FILTER (WHERE (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 10000 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL) AS strict_invalid FROM bb
UNION ALL
SELECT 'plu_original' AS column_name, count(*) AS bodies, count(*) FILTER (WHERE regexp_full_match(substring(b, 154, 7), ' +')) AS blank,
  count(*) FILTER (WHERE NOT regexp_full_match(substring(b, 154, 7), ' +') AND NOT COALESCE((regexp_full_match(substring(b, 154, 7), '[+-]?[0-9]+') AND TRY_CAST(substring(b, 154, 7) AS INTEGER) IS NOT NULL), false)) AS lenient_invalid,
  count(*) FILTER (WHERE (CASE WHEN regexp_full_match(regexp_replace(substring(b, 154, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 154, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL) AS strict_invalid FROM bb
