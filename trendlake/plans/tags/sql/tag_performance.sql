SELECT region, tag, count(*) AS entries,
       count(DISTINCT video_id) AS videos, count(DISTINCT channel_title) AS channels,
       avg(views) AS avg_views, avg(engagement_rate) AS avg_engagement_rate
FROM (SELECT *, unnest(tags) AS tag FROM entries)
GROUP BY ALL
