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
SELECT "topic", "partition", "offset", substring(b, 1, 4) AS loja, substring(b, 5, 2) AS rv, substring(b, 7, 7) AS plu, substring(b, 14, 5) AS fabricante, substring(b, 19, 5) AS produto, substring(b, 24, 1) AS politica_preco, substring(b, 25, 8) AS data_fora_linha, substring(b, 33, 11) AS preco_venda_1_atu, substring(b, 44, 8) AS data_validade_preco_venda_1_atu, substring(b, 52, 11) AS preco_venda_2_ant_1, substring(b, 63, 8) AS dt_validade_preco_venda_2_ant_1, substring(b, 71, 11) AS preco_venda_3_ant_2, substring(b, 82, 8) AS dt_validade_preco_venda_3_ant_2, substring(b, 90, 11) AS preco_sugestao_1_atu, substring(b, 101, 8) AS dt_validade_preco_sugestao_1_atu, substring(b, 109, 11) AS preco_sugestao_2_ant_1, substring(b, 120, 8) AS dt_validade_preco_sugestao_2_ant_1, substring(b, 128, 11) AS preco_sugestao_3_ant_2, substring(b, 139, 8) AS dt_validade_preco_sugestao_3_ant_2, substring(b, 147, 7) AS fator_calculo, substring(b, 154, 7) AS plu_original, substring(b, 161, 1) AS peso_variavel, substring(b, 162, 238) AS filler, substring(b, 400, 1) AS indicador_exclusao FROM bb
