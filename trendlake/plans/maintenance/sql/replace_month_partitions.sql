WITH sides AS (
    SELECT year, month, region, count(*) AS row_count, sum(views)::BIGINT AS total_views,
           'added' AS state
    FROM cleaned GROUP BY 1, 2, 3
    UNION ALL
    SELECT year, month, nullif(region, ''), count(*), sum(views)::BIGINT, 'untouched'
    FROM chart_rows GROUP BY 1, 2, 3
)
SELECT * REPLACE (if(count(*) OVER same_partition = 2, 'replaced', state) AS state)
FROM sides
WINDOW same_partition AS (PARTITION BY year, month, region)
QUALIFY sides.state = min(sides.state) OVER same_partition
