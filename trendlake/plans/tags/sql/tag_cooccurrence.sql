SELECT *, shared_videos * (SELECT count(DISTINCT video_id) FROM video_tags) / (videos_a * videos_b) AS lift
FROM tag_links
WHERE tag_a < tag_b
