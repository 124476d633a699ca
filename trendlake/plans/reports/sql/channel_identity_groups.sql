WITH RECURSIVE named AS (
    SELECT DISTINCT video_id, channel_title FROM chart_entries WHERE channel_title IS NOT NULL
),
links AS (
    SELECT DISTINCT a.channel_title, b.channel_title AS other FROM named a JOIN named b USING (video_id)
),
reachable AS (
    FROM links
    UNION
    SELECT r.channel_title, l.other FROM reachable r JOIN links l ON l.channel_title = r.other
)
SELECT r.channel_title, min(other) AS group_title, count(DISTINCT other) AS group_titles,
       count(DISTINCT video_id) AS group_videos
FROM reachable r JOIN named n ON n.channel_title = r.other
GROUP BY ALL
