WITH delays AS (
    SELECT region,
           (make_timestamp(epoch_us(min(processed_at)))::DATE - trending_date)::INT AS days_late
    FROM chart_entries
    WHERE region IS NOT NULL AND trending_date IS NOT NULL
    GROUP BY video_id, trending_date, region
)
SELECT region, days_late, count(*) AS entries,
       100 * sum(count(*)) OVER (PARTITION BY region ORDER BY days_late)
           / sum(count(*)) OVER (PARTITION BY region) AS cumulative_pct
FROM delays
GROUP BY region, days_late
