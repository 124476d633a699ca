WITH observable AS (
    SELECT video_id, region, category_title, day_offset::INT AS day_offset,
           trending_date + day_offset::INT AS day
    FROM (FROM entries QUALIFY trending_date = min(trending_date) OVER (PARTITION BY video_id, region)),
         generate_series(1, 14) offsets(day_offset)
    WHERE day <= (SELECT max(trending_date) FROM entries)
)
SELECT o.category_title, day_offset, count(*) AS starts, count(e.video_id) AS retained,
       count(e.video_id) / count(*) AS retention
FROM observable o
LEFT JOIN entries e ON e.video_id = o.video_id AND e.region = o.region AND e.trending_date = o.day
GROUP BY ALL
