WITH starts AS (
    SELECT * FROM entries
    QUALIFY row_number() OVER (PARTITION BY video_id, region ORDER BY trending_date) = 1
)
SELECT region, category_title, count(*) AS videos,
       quantile_cont(days_to_trend, 0.5) AS median_days,
       quantile_cont(days_to_trend, 0.9) AS p90_days
FROM starts
WHERE days_to_trend IS NOT NULL
GROUP BY ALL
