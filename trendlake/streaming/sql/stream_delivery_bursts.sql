WITH pauses AS (
    SELECT *, epoch(sent_at - lag(sent_at) OVER (PARTITION BY region ORDER BY sent_at)) AS pause
    FROM routed_files
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 600) OVER (PARTITION BY region ORDER BY sent_at) AS burst
    FROM pauses
)
SELECT region, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at,
       count(*) FILTER (file_type = 'csv') AS csv_files,
       count(*) FILTER (file_type = 'json') AS json_files,
       sum(size)::BIGINT AS total_bytes
FROM numbered
GROUP BY region, burst
