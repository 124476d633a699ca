WITH weekly AS (
    SELECT date_trunc('week', trending_date)::DATE AS week_start, tag,
           count(DISTINCT video_id) AS videos, count(DISTINCT region)::INT AS regions
    FROM (SELECT *, unnest(tags) AS tag FROM chart_rows)
    GROUP BY ALL
),
compared AS (
    SELECT w.*, coalesce(p.videos, 0) AS previous_videos
    FROM weekly w LEFT JOIN weekly p ON p.tag = w.tag AND p.week_start = w.week_start - 7
)
SELECT week_start,
       row_number() OVER (
           PARTITION BY week_start ORDER BY videos - previous_videos DESC, tag)::INT AS rise_rank,
       tag, videos, previous_videos, regions
FROM compared
WHERE videos > previous_videos AND week_start > (SELECT min(trending_date) FROM chart_entries)
QUALIFY rise_rank <= 20
