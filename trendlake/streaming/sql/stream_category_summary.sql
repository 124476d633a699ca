SELECT region, trending_date, category_title, count(*) AS row_count,
       sum(views)::BIGINT AS total_views, avg(engagement_rate) AS avg_engagement_rate,
       count(*) FILTER (engagement_rate >= 10) AS viral_rows
FROM chart_rows
GROUP BY ALL
