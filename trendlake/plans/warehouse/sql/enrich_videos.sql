WITH ranked AS (
    SELECT *, row_number() OVER (
               PARTITION BY region, trending_date
               ORDER BY views DESC, video_id, processed_at)::INT AS trending_rank
    FROM chart_rows
)
SELECT region, trending_date, trending_rank, video_id, processed_at, channel_title,
       category_id, category_title, views, engagement_rate,
       days_to_trend, publish_hour, publish_day_of_week,
       if(days_to_trend > 0, views / days_to_trend, views) AS views_per_day,
       row_number() OVER (
           PARTITION BY region, trending_date, category_title
           ORDER BY trending_rank)::INT AS category_rank,
       count(*) OVER (PARTITION BY region, channel_title) AS channel_trending_count,
       percent_rank() OVER (PARTITION BY region, trending_date ORDER BY views) AS views_percentile,
       engagement_tier, content_type
FROM ranked
