WITH m AS (SELECT DISTINCT "topic", "partition", "offset", value FROM price_messages WHERE value IS NOT NULL)
SELECT "topic", "partition", "offset", length(decode(value)) AS char_length, octet_length(value) AS byte_length,
  regexp_extract(decode(value), '^ac01_([^\n\r\x{85}\x{2028}\x{2029}]*)_m([^\n\r\x{85}\x{2028}\x{2029}]{14})\|([^\n\r\x{85}\x{2028}\x{2029}]{400})', 3) <> '' AS decodes
FROM m WHERE regexp_matches(decode(value), '[^\x00-\x7F]')
