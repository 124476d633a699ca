SELECT 'category_mapping' AS table_name, region, category_id, category_title, is_assignable
FROM latest_categories
UNION ALL BY NAME
SELECT 'global_categories' AS table_name, category_id, category_title,
       bool_or(is_assignable) AS is_assignable,
       list_sort(list_distinct(list(region))) AS available_regions,
       count(DISTINCT region)::INT AS region_count
FROM latest_categories
GROUP BY ALL
