WITH RECURSIVE close AS (
    SELECT tag_a, tag_b FROM tag_links WHERE 4 * shared_videos >= videos_a + videos_b - shared_videos
),
reachable AS (
    FROM close
    UNION
    SELECT r.tag_a, c.tag_b FROM reachable r JOIN close c ON c.tag_a = r.tag_b
)
SELECT tag_a AS tag, links, min(tag_b) AS group_tag, count(*) AS group_size
FROM reachable JOIN (SELECT tag_a, count(*) AS links FROM close GROUP BY tag_a) USING (tag_a)
GROUP BY ALL
