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
SELECT "topic", "partition", "offset", CASE WHEN NOT ((CASE WHEN regexp_full_match(regexp_replace(substring(b, 1, 4), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 1, 4), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 5, 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 5, 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 7, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 7, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 14, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 14, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 19, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 19, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 25, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 25, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 44, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 44, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 63, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 63, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 82, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 82, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 101, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 101, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 120, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 120, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 139, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 139, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 10000 AS FLOAT) AS DOUBLE), 4) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 154, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 154, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL) THEN CASE WHEN regexp_full_match(regexp_replace(substring(b, 1, 4), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 1, 4), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END END AS loja, CASE WHEN NOT ((CASE WHEN regexp_full_match(regexp_replace(substring(b, 1, 4), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 1, 4), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 5, 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 5, 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 7, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 7, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 14, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 14, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 19, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 19, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 25, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 25, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 44, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 44, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 63, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 63, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 82, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 82, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 101, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 101, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 120, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 120, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 139, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 139, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 10000 AS FLOAT) AS DOUBLE), 4) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 154, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 154, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL) THEN CASE WHEN regexp_full_match(regexp_replace(substring(b, 5, 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 5, 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END END AS rv, CASE WHEN NOT ((CASE WHEN regexp_full_match(regexp_replace(substring(b, 1, 4), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 1, 4), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 5, 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 5, 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 7, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 7, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 14, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 14, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 19, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 19, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 25, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 25, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 44, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 44, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 63, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 63, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 82, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 82, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 101, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 101, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 120, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 120, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 139, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 139, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 10000 AS FLOAT) AS DOUBLE), 4) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 154, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 154, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL) THEN CASE WHEN regexp_full_match(regexp_replace(substring(b, 7, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 7, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END END AS plu, CASE WHEN NOT ((CASE WHEN regexp_full_match(regexp_replace(substring(b, 1, 4), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 1, 4), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 5, 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 5, 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 7, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 7, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 14, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 14, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 19, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 19, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 25, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 25, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 44, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 44, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 63, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 63, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 82, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 82, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 101, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 101, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 120, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 120, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 139, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 139, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 10000 AS FLOAT) AS DOUBLE), 4) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 154, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 154, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL) THEN CASE WHEN regexp_full_match(regexp_replace(substring(b, 14, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 14, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END END AS fabricante, CASE WHEN NOT ((CASE WHEN regexp_full_match(regexp_replace(substring(b, 1, 4), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 1, 4), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 5, 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 5, 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 7, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 7, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 14, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 14, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 19, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 19, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 25, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 25, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 44, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 44, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 63, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 63, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 82, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 82, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 101, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 101, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 120, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 120, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 139, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 139, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 10000 AS FLOAT) AS DOUBLE), 4) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 154, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 154, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL) THEN CASE WHEN regexp_full_match(regexp_replace(substring(b, 19, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 19, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END END AS produto, CASE WHEN NOT ((CASE WHEN regexp_full_match(regexp_replace(substring(b, 1, 4), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 1, 4), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 5, 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 5, 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 7, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 7, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 14, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 14, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 19, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 19, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 25, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 25, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 44, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 44, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 63, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 63, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 82, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 82, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 101, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 101, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 120, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 120, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 139, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 139, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 10000 AS FLOAT) AS DOUBLE), 4) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 154, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 154, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL) THEN regexp_replace(substring(b, 24, 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS politica_preco, CASE WHEN NOT ((CASE WHEN regexp_full_match(regexp_replace(substring(b, 1, 4), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 1, 4), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 5, 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 5, 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 7, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 7, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 14, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 14, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 19, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 19, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 25, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 25, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 44, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 44, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 63, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 63, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 82, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 82, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 101, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 101, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 120, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 120, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 139, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 139, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 10000 AS FLOAT) AS DOUBLE), 4) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 154, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 154, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL) THEN CASE WHEN regexp_full_match(regexp_replace(substring(b, 25, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 25, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END END AS data_fora_linha, CASE WHEN NOT ((CASE WHEN regexp_full_match(regexp_replace(substring(b, 1, 4), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 1, 4), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 5, 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 5, 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 7, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 7, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 14, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 14, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 19, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 19, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 25, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 25, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 44, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 44, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 63, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 63, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 82, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 82, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 101, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 101, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 120, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 120, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 139, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 139, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 10000 AS FLOAT) AS DOUBLE), 4) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 154, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 154, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL) THEN CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT) END AS preco_venda_1_atu, CASE WHEN NOT ((CASE WHEN regexp_full_match(regexp_replace(substring(b, 1, 4), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 1, 4), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 5, 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 5, 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 7, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 7, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 14, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 14, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 19, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 19, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 25, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 25, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 44, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 44, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 63, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 63, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 82, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 82, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 101, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 101, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 120, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 120, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 139, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 139, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 10000 AS FLOAT) AS DOUBLE), 4) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 154, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 154, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL) THEN CASE WHEN regexp_full_match(regexp_replace(substring(b, 44, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 44, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END END AS data_validade_preco_venda_1_atu, CASE WHEN NOT ((CASE WHEN regexp_full_match(regexp_replace(substring(b, 1, 4), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 1, 4), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 5, 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 5, 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 7, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 7, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 14, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 14, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 19, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 19, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 25, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 25, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 44, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 44, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 63, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 63, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 82, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 82, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 101, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 101, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 120, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 120, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 139, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 139, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 10000 AS FLOAT) AS DOUBLE), 4) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 154, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 154, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL) THEN CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT) END AS preco_venda_2_ant_1, CASE WHEN NOT ((CASE WHEN regexp_full_match(regexp_replace(substring(b, 1, 4), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 1, 4), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 5, 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 5, 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 7, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 7, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 14, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 14, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 19, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 19, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 25, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 25, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 44, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 44, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 63, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 63, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 82, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 82, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 101, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 101, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 120, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 120, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 139, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 139, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 10000 AS FLOAT) AS DOUBLE), 4) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 154, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 154, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL) THEN CASE WHEN regexp_full_match(regexp_replace(substring(b, 63, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 63, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END END AS dt_validade_preco_venda_2_ant_1, CASE WHEN NOT ((CASE WHEN regexp_full_match(regexp_replace(substring(b, 1, 4), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 1, 4), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 5, 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 5, 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 7, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 7, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 14, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 14, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 19, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 19, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 25, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 25, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 44, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 44, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 63, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 63, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 82, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 82, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 101, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 101, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 120, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 120, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 139, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 139, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 10000 AS FLOAT) AS DOUBLE), 4) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 154, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 154, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL) THEN CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT) END AS preco_venda_3_ant_2, CASE WHEN NOT ((CASE WHEN regexp_full_match(regexp_replace(substring(b, 1, 4), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 1, 4), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 5, 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 5, 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 7, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 7, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 14, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 14, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 19, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 19, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 25, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 25, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 44, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 44, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 63, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 63, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 82, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 82, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 101, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 101, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 120, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 120, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 139, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 139, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 10000 AS FLOAT) AS DOUBLE), 4) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 154, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 154, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL) THEN CASE WHEN regexp_full_match(regexp_replace(substring(b, 82, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 82, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END END AS dt_validade_preco_venda_3_ant_2, CASE WHEN NOT ((CASE WHEN regexp_full_match(regexp_replace(substring(b, 1, 4), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 1, 4), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 5, 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 5, 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 7, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 7, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 14, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 14, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 19, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 19, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 25, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 25, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 44, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 44, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 63, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 63, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 82, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 82, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 101, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 101, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 120, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 120, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 139, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 139, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 10000 AS FLOAT) AS DOUBLE), 4) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 154, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 154, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL) THEN CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT) END AS preco_sugestao_1_atu, CASE WHEN NOT ((CASE WHEN regexp_full_match(regexp_replace(substring(b, 1, 4), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 1, 4), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 5, 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 5, 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 7, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 7, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 14, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 14, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 19, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 19, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 25, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 25, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 44, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 44, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 63, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 63, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 82, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 82, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 101, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 101, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 120, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 120, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 139, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 139, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 10000 AS FLOAT) AS DOUBLE), 4) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 154, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 154, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL) THEN CASE WHEN regexp_full_match(regexp_replace(substring(b, 101, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 101, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END END AS dt_validade_preco_sugestao_1_atu, CASE WHEN NOT ((CASE WHEN regexp_full_match(regexp_replace(substring(b, 1, 4), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 1, 4), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 5, 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 5, 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 7, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 7, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 14, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 14, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 19, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 19, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 25, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 25, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 44, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 44, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 63, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 63, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 82, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 82, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 101, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 101, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 120, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 120, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 139, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 139, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 10000 AS FLOAT) AS DOUBLE), 4) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 154, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 154, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL) THEN CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT) END AS preco_sugestao_2_ant_1, CASE WHEN NOT ((CASE WHEN regexp_full_match(regexp_replace(substring(b, 1, 4), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 1, 4), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 5, 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 5, 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 7, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 7, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 14, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 14, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 19, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 19, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 25, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 25, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 44, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 44, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 63, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 63, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 82, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 82, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 101, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 101, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 120, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 120, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 139, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 139, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 10000 AS FLOAT) AS DOUBLE), 4) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 154, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 154, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL) THEN CASE WHEN regexp_full_match(regexp_replace(substring(b, 120, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 120, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END END AS dt_validade_preco_sugestao_2_ant_1, CASE WHEN NOT ((CASE WHEN regexp_full_match(regexp_replace(substring(b, 1, 4), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 1, 4), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 5, 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 5, 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 7, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 7, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 14, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 14, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 19, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 19, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 25, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 25, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 44, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 44, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 63, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 63, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 82, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 82, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 101, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 101, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 120, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 120, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 139, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 139, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 10000 AS FLOAT) AS DOUBLE), 4) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 154, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 154, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL) THEN CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT) END AS preco_sugestao_3_ant_2, CASE WHEN NOT ((CASE WHEN regexp_full_match(regexp_replace(substring(b, 1, 4), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 1, 4), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 5, 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 5, 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 7, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 7, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 14, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 14, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 19, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 19, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 25, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 25, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 44, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 44, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 63, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 63, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 82, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 82, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 101, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 101, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 120, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 120, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 139, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 139, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 10000 AS FLOAT) AS DOUBLE), 4) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 154, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 154, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL) THEN CASE WHEN regexp_full_match(regexp_replace(substring(b, 139, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 139, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END END AS dt_validade_preco_sugestao_3_ant_2, CASE WHEN NOT ((CASE WHEN regexp_full_match(regexp_replace(substring(b, 1, 4), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 1, 4), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 5, 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 5, 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 7, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 7, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 14, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 14, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 19, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 19, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 25, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 25, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 44, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 44, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 63, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 63, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 82, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 82, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 101, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 101, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 120, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 120, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 139, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 139, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 10000 AS FLOAT) AS DOUBLE), 4) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 154, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 154, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL) THEN CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 10000 AS FLOAT) AS DOUBLE), 4) AS FLOAT) END AS fator_calculo, CASE WHEN NOT ((CASE WHEN regexp_full_match(regexp_replace(substring(b, 1, 4), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 1, 4), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 5, 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 5, 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 7, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 7, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 14, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 14, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 19, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 19, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 25, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 25, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 44, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 44, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 63, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 63, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 82, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 82, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 101, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 101, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 120, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 120, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 139, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 139, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 10000 AS FLOAT) AS DOUBLE), 4) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 154, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 154, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL) THEN CASE WHEN regexp_full_match(regexp_replace(substring(b, 154, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 154, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END END AS plu_original, CASE WHEN NOT ((CASE WHEN regexp_full_match(regexp_replace(substring(b, 1, 4), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 1, 4), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 5, 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 5, 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 7, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 7, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 14, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 14, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 19, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 19, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 25, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 25, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 44, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 44, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 63, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 63, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 82, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 82, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 101, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 101, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 120, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 120, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 139, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 139, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 10000 AS FLOAT) AS DOUBLE), 4) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 154, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 154, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL) THEN regexp_replace(substring(b, 161, 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS peso_variavel, CASE WHEN NOT ((CASE WHEN regexp_full_match(regexp_replace(substring(b, 1, 4), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 1, 4), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 5, 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 5, 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 7, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 7, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 14, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 14, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 19, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 19, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 25, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 25, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 44, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 44, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 63, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 63, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 82, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 82, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 101, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 101, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 120, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 120, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 139, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 139, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 10000 AS FLOAT) AS DOUBLE), 4) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 154, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 154, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL) THEN regexp_replace(substring(b, 162, 237), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS filler, CASE WHEN NOT ((CASE WHEN regexp_full_match(regexp_replace(substring(b, 1, 4), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 1, 4), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 5, 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 5, 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 7, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 7, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 14, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 14, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 19, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 19, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 25, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 25, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 44, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 44, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 63, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 63, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 82, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 82, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 101, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 101, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 120, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 120, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 139, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 139, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 10000 AS FLOAT) AS DOUBLE), 4) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 154, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 154, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL) THEN regexp_replace(substring(b, 399, 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS indicador_exclusao, CASE WHEN (CASE WHEN regexp_full_match(regexp_replace(substring(b, 1, 4), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 1, 4), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 5, 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 5, 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 7, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 7, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 14, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 14, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 19, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 19, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 25, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 25, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 44, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 44, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 63, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 63, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 82, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 82, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 101, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 101, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 120, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 120, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 139, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 139, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 10000 AS FLOAT) AS DOUBLE), 4) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 154, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 154, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL THEN 'bad_number' END AS error FROM bb
