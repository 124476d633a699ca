SELECT region, year, month, category_title,
       count(*) AS video_count,
       sum(views)::BIGINT AS total_views,
       avg(views) AS avg_views,
       avg(engagement_rate) AS avg_engagement_rate,
       avg(days_to_trend) AS avg_days_to_trend,
       count(DISTINCT channel_title) AS unique_channels
FROM chart_rows
GROUP BY ALL
