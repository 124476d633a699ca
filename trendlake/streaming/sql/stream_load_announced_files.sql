WITH records AS (
    SELECT *, format('csv/{0}/{1}/{0}videos.csv', coalesce(region, 'unknown'),
                     coalesce(ingestion_date, 'unknown')) AS object_key
    FROM parsed_records
), announced AS (
    SELECT object_key, count(*) AS notifications FROM routed_files GROUP BY ALL
), landed AS (
    SELECT object_key FROM records UNION SELECT object_key FROM landed_categories
), winners AS (
    (SELECT object_key, views FROM records SEMI JOIN announced USING (object_key)
     WHERE video_id IS NOT NULL AND views >= 0
     QUALIFY row_number() OVER (
         PARTITION BY video_id, trending_date, region
         ORDER BY ingestion_date DESC NULLS LAST, views DESC, raw, object_key) = 1)
    UNION ALL
    (SELECT object_key, NULL FROM category_elements SEMI JOIN announced USING (object_key)
     QUALIFY row_number() OVER (
         PARTITION BY region, category_id
         ORDER BY ingestion_date DESC, category_title NULLS LAST, assignable DESC NULLS LAST,
                  object_key) = 1)
), stored AS (
    SELECT object_key, count(*) AS n, sum(views)::BIGINT AS total_views FROM winners GROUP BY ALL
)
SELECT object_key,
       CASE WHEN landed.object_key IS NULL THEN 'missing'
            WHEN notifications IS NULL THEN 'unannounced' ELSE 'loaded' END AS status,
       coalesce(notifications, 0) AS notifications, coalesce(n, 0) AS stored_rows, total_views
FROM landed FULL JOIN announced USING (object_key) LEFT JOIN stored USING (object_key)
