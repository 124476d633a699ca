SELECT region, category_title,
       count(*) AS video_count,
       round(avg(views)) AS avg_views,
       round(avg(engagement_rate)::DECIMAL(38, 12), 2)::DOUBLE AS avg_engagement_rate,
       round(avg(like_ratio)::DECIMAL(38, 12), 1)::DOUBLE AS avg_like_ratio,
       round(avg(days_to_trend)::DECIMAL(38, 10), 1)::DOUBLE AS avg_days_to_trend,
       round(avg(tag_count)::DECIMAL(38, 10), 1)::DOUBLE AS avg_tag_count,
       round(avg(title_length)) AS avg_title_length
FROM chart_rows
WHERE year >= 2024
GROUP BY ALL
