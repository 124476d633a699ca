WITH cells AS (
    SELECT landed_region AS region, unnest([
        {field: 'views', text: raw.views, ok: views IS NOT NULL},
        ('likes', raw.likes, likes IS NOT NULL),
        ('dislikes', raw.dislikes, dislikes IS NOT NULL),
        ('comment_count', raw.comment_count, comment_count IS NOT NULL),
        ('category_id', raw.category_id, category_id IS NOT NULL),
        ('trending_date', raw.trending_date, trending_date IS NOT NULL),
        ('publish_time', raw.publish_time, published_at IS NOT NULL),
        ('comments_disabled', raw.comments_disabled, comments_disabled IS NOT NULL),
        ('ratings_disabled', raw.ratings_disabled, ratings_disabled IS NOT NULL),
        ('video_error_or_removed', raw.video_error_or_removed, video_error_or_removed IS NOT NULL)
    ], recursive := true)
    FROM parsed_records
)
SELECT region, field,
       count(*) FILTER (text IS NULL) AS missing,
       count(*) FILTER (text IS NOT NULL AND NOT ok) AS malformed,
       count(*) FILTER (ok) AS parsed
FROM cells
GROUP BY ALL
