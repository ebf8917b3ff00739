WITH m AS (
  SELECT DISTINCT "topic", "partition", "offset", decode(value) AS t FROM price_messages WHERE value IS NOT NULL
), e AS (
  SELECT *, regexp_extract(t, '^(ac01_[^\n\r\x{85}\x{2028}\x{2029}]*_m[^\n\r\x{85}\x{2028}\x{2029}]{14}\|)[^\n\r\x{85}\x{2028}\x{2029}]{162,399}$', 1) AS cut,
         regexp_extract(t, '^(ac01_[^\n\r\x{85}\x{2028}\x{2029}]*_m[^\n\r\x{85}\x{2028}\x{2029}]{14}\|)[^\n\r\x{85}\x{2028}\x{2029}]{400}', 1) AS whole
  FROM m
), b AS (
  SELECT "topic", "partition", "offset", 1 AS body_no, cut AS before, substring(t, length(cut) + 1) AS body FROM e WHERE cut != ''
  UNION ALL
  SELECT "topic", "partition", "offset", unnest(range(2, len(l) + 2)) AS body_no, whole AS before, unnest(l) AS body
  FROM (SELECT *, list_filter(regexp_split_to_array(t, '[\n\r\x{85}\x{2028}\x{2029}]')[2:], lambda x: length(x) >= 162) AS l
        FROM e WHERE whole != '')
), s AS (
  SELECT *, regexp_replace(substring(before, length(before) - 14, 14), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS stamp FROM b
)
SELECT "topic", "partition", "offset", CAST(body_no AS INTEGER) AS body_no, before || rpad(body, 400, ' ') AS value
FROM s WHERE regexp_full_match(stamp, '[+-]?[0-9]+') AND TRY_CAST(stamp AS BIGINT) IS NOT NULL
