WITH m AS (SELECT DISTINCT "topic", "partition", "offset", decode(value) AS t FROM price_messages),
e AS (SELECT "topic", "partition", "offset", regexp_extract(t, '^ac01_([^\n\r\x{85}\x{2028}\x{2029}]*)_m([^\n\r\x{85}\x{2028}\x{2029}]{14})\|([^\n\r\x{85}\x{2028}\x{2029}]{400})', 1) AS g1, regexp_extract(t, '^ac01_([^\n\r\x{85}\x{2028}\x{2029}]*)_m([^\n\r\x{85}\x{2028}\x{2029}]{14})\|([^\n\r\x{85}\x{2028}\x{2029}]{400})', 2) AS g2,
             regexp_extract(t, '^ac01_([^\n\r\x{85}\x{2028}\x{2029}]*)_m([^\n\r\x{85}\x{2028}\x{2029}]{14})\|([^\n\r\x{85}\x{2028}\x{2029}]{400})', 3) AS g3 FROM m)
SELECT "topic", "partition", "offset", CASE WHEN g3 <> '' THEN g1 END AS source, CASE WHEN g3 <> '' THEN g2 END AS stamp,
       NULLIF(g3, '') AS body FROM e
