SELECT region, content_type, engagement_tier, count(*) AS row_count, avg(views) AS avg_views,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY region, content_type) AS share_pct,
       count(*) FILTER (comments_disabled OR ratings_disabled) AS restricted_rows
FROM chart_rows
GROUP BY region, content_type, engagement_tier
