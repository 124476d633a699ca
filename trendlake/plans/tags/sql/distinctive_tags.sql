WITH uses AS (
    SELECT region, tag, count(DISTINCT video_id) AS videos
    FROM (SELECT region, video_id, unnest(tags) AS tag FROM chart_rows WHERE region IS NOT NULL)
    GROUP BY ALL
),
expectations AS (
    SELECT *, sum(videos) OVER (PARTITION BY tag)
                  * (sum(videos) OVER (PARTITION BY region) / sum(videos) OVER ()) AS expected
    FROM uses
)
SELECT region,
       row_number() OVER (
           PARTITION BY region
           ORDER BY round((videos - expected) / sqrt(expected), 9) DESC, tag)::INT AS place,
       tag, videos, expected AS expected_videos
FROM expectations
WHERE videos >= 3 AND videos > expected
QUALIFY place <= 20
