WITH charts AS (
    SELECT region, trending_date, list(video_id) AS ids,
           lag(trending_date) OVER in_time AS previous_date,
           coalesce(lag(list(video_id)) OVER in_time, []) AS previous_ids
    FROM entries
    GROUP BY region, trending_date
    WINDOW in_time AS (PARTITION BY region ORDER BY trending_date)
)
SELECT region, trending_date, previous_date, len(ids) AS videos,
       len(list_intersect(ids, previous_ids)) AS stayed,
       videos - stayed AS entered, len(previous_ids) - stayed AS dropped
FROM charts
