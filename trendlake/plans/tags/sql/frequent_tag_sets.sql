WITH RECURSIVE support AS (
    SELECT greatest(5, count(DISTINCT video_id) / 200) AS least FROM video_tags
),
common AS (
    FROM video_tags QUALIFY count(*) OVER (PARTITION BY tag) >= (FROM support)
),
subsets AS (
    SELECT video_id, [tag] AS members FROM common
    UNION ALL
    SELECT video_id, list_append(members, tag)
    FROM subsets JOIN common USING (video_id)
    WHERE tag > members[-1] AND len(members) < 4
)
SELECT array_to_string(members, '|') AS tags, len(members)::INT AS set_size,
       count(*) AS videos, avg(peak) AS avg_peak_views
FROM subsets JOIN (SELECT video_id, max(views) AS peak FROM chart_entries GROUP BY ALL) USING (video_id)
WHERE len(members) > 1
GROUP BY members
HAVING count(*) >= (FROM support)
