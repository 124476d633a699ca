SELECT region, year, month, category_title,
       row_number() OVER (
           PARTITION BY region, year, month, category_title
           ORDER BY max(views) DESC, video_id)::INT AS category_rank,
       video_id, max(views) AS peak_views,
       first(trending_date ORDER BY views DESC, trending_date) AS peak_date,
       count(*)::INT AS chart_days
FROM entries
GROUP BY region, year, month, category_title, video_id
QUALIFY category_rank <= 3
