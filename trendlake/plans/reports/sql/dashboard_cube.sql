SELECT grouping(region) = 1 AS all_regions, grouping(month_start) = 1 AS all_months,
       grouping(category_title) = 1 AS all_categories,
       region, month_start, category_title,
       count(*) AS row_count,
       count(DISTINCT video_id) AS videos, count(DISTINCT channel_title) AS channels,
       sum(views)::BIGINT AS total_views, avg(engagement_rate) AS avg_engagement_rate
FROM (SELECT *, date_trunc('month', trending_date)::DATE AS month_start FROM chart_rows)
GROUP BY CUBE (region, month_start, category_title)
HAVING count(*) > 0
