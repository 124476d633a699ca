SELECT video_id, trending_date, region, category_id, engagement_rate,
       4 * quantile_cont(engagement_rate, 0.75) OVER peers
       - 3 * quantile_cont(engagement_rate, 0.25) OVER peers AS upper_fence
FROM entries
WHERE views > 0 AND engagement_rate IS NOT NULL
WINDOW peers AS (PARTITION BY region, category_id)
QUALIFY engagement_rate - upper_fence > 1e-9
