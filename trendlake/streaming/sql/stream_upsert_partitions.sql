SELECT video_id, trending_date, region, ingestion_date, title, channel_title, views, likes
FROM cleaned
