WITH channels AS (
    SELECT region, year, month, count(*) AS size
    FROM entries
    WHERE channel_title IS NOT NULL
    GROUP BY region, year, month, channel_title
),
months AS (
    SELECT region, year, month, sum(size)::BIGINT AS entries, count(*) AS channels,
           list(size ORDER BY size DESC) AS sizes
    FROM channels
    GROUP BY ALL
)
SELECT * EXCLUDE (sizes),
       list_sum(sizes[:10]) / entries AS top10_share,
       list_sum([(a / entries) ** 2 FOR a IN sizes]) AS hhi,
       list_sum([list_sum([abs(a - b) FOR b IN sizes]) FOR a IN sizes]) / (2 * channels * entries) AS gini
FROM months
