WITH calendar AS (
    SELECT unnest(generate_series(min(trending_date), max(trending_date), INTERVAL 1 DAY))::DATE
           AS trending_date
    FROM chart_entries
),
missing AS (
    SELECT *, trending_date - row_number() OVER (PARTITION BY region ORDER BY trending_date)::INT AS gap
    FROM (FROM ingested_regions, calendar) ANTI JOIN chart_entries USING (region, trending_date)
)
SELECT region, min(trending_date) AS gap_start, max(trending_date) AS gap_end, count(*)::INT AS days
FROM missing
GROUP BY region, gap
