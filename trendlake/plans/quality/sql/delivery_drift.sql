WITH sides AS (
    (SELECT true AS is_stored, * FROM chart_rows
     QUALIFY row_number() OVER (
         PARTITION BY video_id, trending_date, region ORDER BY processed_at DESC) = 1)
    UNION ALL BY NAME
    SELECT false AS is_stored, region, views, engagement_rate, like_ratio, tag_count, title_length,
           trending_date - make_timestamp(epoch_us(published_at))::DATE AS days_to_trend
    FROM cleaned
), measured AS (
    SELECT is_stored, region,
           unnest(['views', 'engagement_rate', 'like_ratio', 'days_to_trend', 'tag_count',
                   'title_length']) AS measure,
           unnest([views, engagement_rate, like_ratio, days_to_trend, tag_count, title_length]) AS x
    FROM sides
), shares AS (
    SELECT *,
           count(x) FILTER (is_stored) OVER (series ORDER BY x)
               / nullif(count(x) FILTER (is_stored) OVER series, 0) AS stored_share,
           count(x) FILTER (NOT is_stored) OVER (series ORDER BY x)
               / nullif(count(x) FILTER (NOT is_stored) OVER series, 0) AS delivered_share
    FROM measured
    WINDOW series AS (PARTITION BY region, measure)
)
SELECT region, measure,
       count(x) FILTER (is_stored) AS stored_values,
       count(*) FILTER (is_stored AND x IS NULL) AS stored_nulls,
       count(x) FILTER (NOT is_stored) AS delivered_values,
       count(*) FILTER (NOT is_stored AND x IS NULL) AS delivered_nulls,
       max(abs(stored_share - delivered_share)) AS distance
FROM shares
GROUP BY ALL
