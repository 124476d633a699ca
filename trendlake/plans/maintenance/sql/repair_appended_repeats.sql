SELECT DISTINCT video_id, trending_date, region, title, views, likes, processed_at,
       min(processed_at) OVER same_key AS first_processed_at,
       count(*) OVER same_key AS stored_rows
FROM chart_entries
WINDOW same_key AS (PARTITION BY video_id, trending_date, region)
QUALIFY processed_at = max(processed_at) OVER same_key
