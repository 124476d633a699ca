WITH marked AS (
    SELECT *, row_number() OVER (
               PARTITION BY region, channel_title, video_id ORDER BY views DESC) = 1 AS is_peak
    FROM entries
    WHERE channel_title IS NOT NULL
)
SELECT region, channel_title, count(*) AS entries, count(DISTINCT video_id) AS videos,
       count(DISTINCT trending_date)::INT AS chart_days,
       (sum(views) FILTER (is_peak))::BIGINT AS total_peak_views,
       rank() OVER (PARTITION BY region ORDER BY count(*) DESC)::INT AS channel_rank
FROM marked
GROUP BY region, channel_title
