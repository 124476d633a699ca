SELECT video_id, min(trending_date) AS first_date, max(trending_date) AS last_date,
       count(DISTINCT trending_date)::INT AS chart_days, count(DISTINCT region)::INT AS regions,
       max(views) AS max_views,
       first(views ORDER BY trending_date DESC, processed_at DESC, region) AS latest_views,
       first(title ORDER BY trending_date DESC, processed_at DESC, region) AS latest_title
FROM chart_entries
WHERE region IS NOT NULL AND trending_date IS NOT NULL
GROUP BY video_id
