WITH regions AS (SELECT region, list(DISTINCT video_id) AS ids FROM chart_entries GROUP BY region)
SELECT a.region AS region_a, b.region AS region_b, len(a.ids) AS videos_a, len(b.ids) AS videos_b,
       len(list_intersect(a.ids, b.ids)) AS shared_videos,
       shared_videos / (videos_a + videos_b - shared_videos) AS jaccard
FROM regions a JOIN regions b ON a.region < b.region
