WITH l AS (SELECT file_name, line_number, line AS b, length(line) AS L FROM price_lines)
SELECT file_name, line_number, CASE WHEN L < 163 THEN 'bad_length' ELSE 'bad_number' END AS error
FROM l WHERE L < 163 OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 1, 4), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 1, 4), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 5, 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 5, 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 7, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 7, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 14, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 14, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 19, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 19, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 25, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 25, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 33, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 44, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 44, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 52, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 63, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 63, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 71, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 82, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 82, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 90, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 101, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 101, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 109, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 120, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 120, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 128, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 100 AS FLOAT) AS DOUBLE), 2) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 139, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 139, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END) IS NULL OR (CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)) THEN TRY_CAST(regexp_replace(substring(b, 147, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END / 10000 AS FLOAT) AS DOUBLE), 4) AS FLOAT)) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(substring(b, 154, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substring(b, 154, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END) IS NULL
