SELECT category_id, category_title,
       list_sort(list_distinct(list(region))) AS available_regions,
       bool_or(is_assignable) AS is_assignable,
       count(DISTINCT region)::INT AS region_count
FROM latest_categories
GROUP BY ALL
