SELECT region, file_date,
       min(sent_at) FILTER (file_type = 'csv') AS csv_at,
       min(sent_at) FILTER (file_type = 'json') AS json_at,
       if(count(DISTINCT file_type) = 2, greatest(csv_at, json_at), NULL) AS ready_at
FROM routed_files
WHERE len(pieces) >= 4
GROUP BY region, file_date
