WITH l AS (
  SELECT CASE WHEN regexp_full_match(regexp_replace(substring(line, 1, 4), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(line, 1, 4), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END AS loja, CASE WHEN regexp_full_match(regexp_replace(substring(line, 7, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(line, 7, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END AS plu, file_name, line_number,
         TRY_CAST(regexp_extract(file_name, '_m([0-9]{14})', 1) AS BIGINT) AS dump_stamp,
         regexp_replace(substring(line, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS price
  FROM price_lines
), r AS (
  SELECT *, CASE WHEN regexp_full_match(price, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(price AS FLOAT))
                 THEN CAST(round(CAST(CAST(TRY_CAST(price AS FLOAT) / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT) END AS dump_price
  FROM l WHERE loja IS NOT NULL AND plu IS NOT NULL
), d AS (
  SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY loja, plu ORDER BY dump_stamp DESC, file_name DESC, line_number DESC) = 1
), t AS (
  SELECT loja, plu, preco_venda_1_atu AS table_price, rtimestamp AS table_stamp FROM price_catalog WHERE loja IN (SELECT loja FROM r)
  QUALIFY row_number() OVER (PARTITION BY loja, plu ORDER BY rtimestamp DESC, preco_venda_1_atu DESC NULLS LAST) = 1
), b AS (
  SELECT coalesce(d.loja, t.loja) AS loja, coalesce(d.plu, t.plu) AS plu,
         CASE WHEN t.loja IS NULL THEN 'missing_in_table' WHEN d.loja IS NULL THEN 'missing_in_dump'
              WHEN dump_price IS DISTINCT FROM table_price THEN 'price_differs' END AS status,
         dump_price, table_price, dump_stamp, table_stamp
  FROM d FULL JOIN t ON d.loja = t.loja AND d.plu = t.plu
)
SELECT * FROM b WHERE status IS NOT NULL
