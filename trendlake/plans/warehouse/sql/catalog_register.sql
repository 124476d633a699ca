SELECT 'trending_videos' AS table_name, year, month, nullif(region, '') AS region,
       count(*) AS row_count
FROM chart_rows GROUP BY 2, 3, 4
UNION ALL
SELECT 'category_mapping', NULL, NULL, nullif(region, ''), count(*)
FROM region_categories GROUP BY 4
