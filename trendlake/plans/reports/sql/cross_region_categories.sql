WITH places AS (
    SELECT region, year, month, category_title, count(*) AS row_count,
           row_number() OVER (
               PARTITION BY region, year, month ORDER BY count(*) DESC, category_title) AS place
    FROM chart_rows
    WHERE region IS NOT NULL AND trending_date IS NOT NULL AND category_title IS NOT NULL
    GROUP BY region, year, month, category_title
)
SELECT year, month, category_title, count(*)::INT AS region_count,
       string_agg(region, ',' ORDER BY region) AS regions,
       min(place)::INT AS best_rank, sum(row_count)::BIGINT AS row_count
FROM places
WHERE place <= 5
GROUP BY ALL
HAVING count(*) >= 3
