WITH divided AS (
    SELECT *, likes::HUGEINT + dislikes + comment_count AS total, greatest(views, 1) AS divisor,
           abs(total) * 1000000 // divisor AS units, abs(total) * 1000000 % divisor AS rest
    FROM chart_entries
)
SELECT video_id, trending_date, region, processed_at,
       sign(total) * (units + (2 * rest + units % 2 > divisor)::INT) / 10000 AS engagement_rate,
       CASE WHEN engagement_rate > 10 THEN 'viral' WHEN engagement_rate > 5 THEN 'high'
            WHEN engagement_rate > 2 THEN 'medium' ELSE 'low' END AS strict_tier
FROM divided
