SELECT region,
       row_number() OVER (
           PARTITION BY region, trending_date
           ORDER BY views DESC, video_id, processed_at)::INT AS trending_rank,
       title, channel_title, category_title, views, likes, comment_count,
       engagement_rate, like_ratio, days_to_trend, trending_date
FROM chart_rows
WHERE trending_date >= (SELECT max(trending_date) - 30 FROM chart_entries)
QUALIFY trending_rank <= 10
