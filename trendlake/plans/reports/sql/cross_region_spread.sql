WITH arrivals AS (
    SELECT video_id, region, min(trending_date) AS day, count(*) OVER (PARTITION BY region) AS total
    FROM entries
    GROUP BY video_id, region
)
SELECT a.region AS from_region, b.region AS to_region, count(*) AS videos,
       avg(b.day - a.day) AS avg_lag_days, max(b.day - a.day)::INT AS max_lag_days,
       count(*) / any_value(a.total) AS share
FROM arrivals a JOIN arrivals b ON a.video_id = b.video_id AND a.day < b.day
GROUP BY ALL
