SELECT video_id, trending_date, region,
       lag(title IGNORE NULLS) OVER days AS old_title, title AS new_title,
       (lag(views) OVER days - lag(views, 2) OVER days)
           / (lag(trending_date) OVER days - lag(trending_date, 2) OVER days) AS gain_before,
       (lead(views) OVER days - views)
           / (lead(trending_date) OVER days - trending_date) AS gain_after
FROM entries
WINDOW days AS (PARTITION BY video_id, region ORDER BY trending_date)
QUALIFY old_title != new_title
