WITH titles AS (
    SELECT region, category_title, count(*) AS row_count, sum(views)::BIGINT AS total_views,
           100 * count(*) / sum(count(*)) OVER (PARTITION BY region) AS share_pct
    FROM chart_rows
    GROUP BY region, category_title
)
SELECT *, lead(category_title) OVER by_size AS runner_up,
       row_count - lead(row_count) OVER by_size AS lead_rows
FROM titles
WHERE region IS NOT NULL AND category_title IS NOT NULL
WINDOW by_size AS (PARTITION BY region ORDER BY row_count DESC, category_title)
QUALIFY row_number() OVER by_size = 1
