-- A row of nulls adds no pair, but keeps the overall figures of an empty table.
WITH scoped AS (
    SELECT 'region' AS scope, * FROM chart_rows
    UNION ALL BY NAME SELECT 'all' AS scope, * EXCLUDE (region) FROM chart_rows
    UNION ALL BY NAME SELECT 'all' AS scope
),
features AS (
    SELECT *, unnest(['publish_hour', 'title_length', 'tag_count']) AS feature,
           unnest([publish_hour, title_length, tag_count]) AS x
    FROM scoped
),
observations AS (
    SELECT scope, region, feature, x,
           unnest(['views', 'likes', 'comment_count', 'engagement_rate']) AS metric,
           unnest([views, likes, comment_count, engagement_rate]) AS y
    FROM features
)
SELECT scope, region, feature, metric,
       count(x + y) AS pairs, nullif(corr(x, y), 'nan') AS correlation
FROM observations
GROUP BY ALL
