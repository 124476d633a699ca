-- A row of nulls adds no video, but keeps the twelve rows of an empty table.
WITH features AS (
    SELECT *, unnest(['publish_hour', 'title_length', 'tag_count']) AS feature,
           unnest([publish_hour, title_length, tag_count]) AS x
    FROM (FROM debuts UNION ALL BY NAME SELECT NULL AS views)
),
observations AS (
    SELECT feature, x,
           unnest(['views', 'likes', 'comment_count', 'engagement_rate']) AS metric,
           unnest([views, likes, comment_count, engagement_rate]) AS y
    FROM features
),
ranks AS (
    SELECT feature, metric, x + y IS NOT NULL AS complete,
           (rank() OVER by_x + count(*) OVER by_x) / 2 AS rank_x,
           (rank() OVER by_y + count(*) OVER by_y) / 2 AS rank_y
    FROM observations
    WINDOW by_x AS (PARTITION BY feature, metric, x + y IS NULL ORDER BY x),
           by_y AS (PARTITION BY feature, metric, x + y IS NULL ORDER BY y)
)
SELECT feature, metric, count(*) FILTER (complete) AS videos,
       nullif(corr(rank_x, rank_y) FILTER (complete), 'nan') AS correlation
FROM ranks
GROUP BY ALL
