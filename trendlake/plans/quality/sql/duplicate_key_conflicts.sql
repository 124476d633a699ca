SELECT video_id, trending_date, region,
       count(*) AS row_count,
       count(DISTINCT struct_update(raw, ingestion_date := '')) AS versions,
       min(views) AS min_views, max(views) AS max_views,
       min(ingestion_date) AS first_ingestion, max(ingestion_date) AS last_ingestion
FROM valid_records
GROUP BY ALL
HAVING versions > 1
