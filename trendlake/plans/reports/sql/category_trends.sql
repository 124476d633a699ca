SELECT year, month, region, category_title,
       count(*) AS trending_video_count,
       sum(views)::BIGINT AS total_views,
       round(avg(engagement_rate)::DECIMAL(38, 12), 2)::DOUBLE AS avg_engagement,
       count(DISTINCT channel_title) AS unique_channels,
       round(1000 * count(*) / sum(count(*)) OVER (PARTITION BY year, month, region)) / 10
           AS category_share_pct
FROM chart_rows
GROUP BY year, month, region, category_title
