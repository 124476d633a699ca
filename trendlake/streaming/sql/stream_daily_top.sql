SELECT region, trending_date, trending_rank, video_id, title, channel_title, views
FROM ranked_entries
WHERE trending_rank <= 10
