WITH unmatched AS (
    SELECT region, category_id, count(*) AS row_count, count(DISTINCT video_id) AS videos,
           sum(views)::BIGINT AS total_views
    FROM chart_entries ANTI JOIN region_categories USING (region, category_id)
    GROUP BY ALL
)
SELECT *, (SELECT category_title FROM region_categories c
           WHERE c.category_id = u.category_id AND category_title IS NOT NULL
           GROUP BY category_title ORDER BY count(*) DESC, category_title LIMIT 1) AS suggested_title
FROM unmatched u
