SELECT category_title, title_length // 10 * 10 AS length_from, count(*) AS videos,
       median(views) AS median_views, median(engagement_rate) AS median_engagement_rate
FROM debuts
WHERE title IS NOT NULL
GROUP BY ALL
