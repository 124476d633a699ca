WITH changes AS (
    SELECT * FROM observed_titles
    QUALIFY category_title IS DISTINCT FROM
            lag(category_title) OVER (PARTITION BY region, category_id ORDER BY ingestion_date)
)
SELECT region, category_id, (row_number() OVER in_time)::INT AS version, category_title,
       ingestion_date AS valid_from, lead(ingestion_date) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY region, category_id ORDER BY ingestion_date)
