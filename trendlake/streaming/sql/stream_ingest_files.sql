SELECT region, ingestion_date, count(*) AS row_count, sum(views)::BIGINT AS total_views,
       min(trending_date) AS first_date, max(trending_date) AS last_date
FROM valid_records
GROUP BY ALL
