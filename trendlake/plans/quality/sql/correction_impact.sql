WITH versions AS (
    SELECT region, year, month, count(DISTINCT processed_at) AS runs,
           last(views ORDER BY processed_at) - first(views ORDER BY processed_at) AS change
    FROM chart_rows
    WHERE region IS NOT NULL AND trending_date IS NOT NULL
    GROUP BY video_id, trending_date, region, year, month
)
SELECT region, year, month, count(*) AS entries,
       count(*) FILTER (runs > 1) AS restated,
       count(*) FILTER (change > 0) AS raised,
       count(*) FILTER (change < 0) AS lowered,
       sum(change)::BIGINT AS net_views_change,
       max(abs(change)) AS largest_change
FROM versions
GROUP BY ALL
