SELECT run_at, region,
       max(octet_length(content)) FILTER (file_name = region || 'videos.csv') AS csv_bytes,
       max(octet_length(content)) FILTER (file_name = region || '_category_id.json') AS json_bytes,
       ['none', 'csv_only', 'json_only', 'both'][
           1 + (csv_bytes IS NOT NULL)::INT + 2 * (json_bytes IS NOT NULL)::INT] AS status
FROM staged_files, ingested_regions
GROUP BY run_at, region
