WITH runs AS (
    SELECT video_id, region, min(trending_date) AS start_date, max(trending_date) AS end_date
    FROM (SELECT *, trending_date - row_number() OVER (
                     PARTITION BY video_id, region ORDER BY trending_date)::INT AS run
          FROM entries)
    GROUP BY video_id, region, run
)
SELECT video_id, region, (row_number() OVER in_time)::INT AS streak_number, start_date, end_date,
       (end_date - start_date + 1)::INT AS days,
       (start_date - lag(end_date) OVER in_time - 1)::INT AS days_away
FROM runs
WINDOW in_time AS (PARTITION BY video_id, region ORDER BY start_date)
