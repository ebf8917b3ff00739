WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM price_messages),
ends AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM o GROUP BY ALL),
c AS (SELECT group_id, topic, "partition", max(committed_offset) AS committed_offset FROM consumer_offsets GROUP BY ALL),
g AS (SELECT DISTINCT group_id FROM consumer_offsets)
SELECT g.group_id, e.topic, e."partition", c.committed_offset, e.end_offset,
       (SELECT count(*) FROM o WHERE o.topic = e.topic AND o."partition" = e."partition"
          AND (c.committed_offset IS NULL OR o."offset" >= c.committed_offset)) AS pending
FROM g CROSS JOIN ends e
LEFT JOIN c ON c.group_id = g.group_id AND c.topic = e.topic AND c."partition" = e."partition"
