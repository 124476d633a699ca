SELECT region, publish_day_of_week, publish_hour,
       count(*) AS row_count, count(DISTINCT video_id) AS videos, avg(views) AS avg_views,
       avg(engagement_rate) AS avg_engagement_rate, avg(days_to_trend) AS avg_days_to_trend
FROM chart_rows
WHERE published_at IS NOT NULL
GROUP BY ALL
