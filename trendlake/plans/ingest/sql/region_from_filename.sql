SELECT file_id, file_name,
       if(file_name LIKE '%.csv', 'csv', 'json') AS file_type,
       if(file_type = 'csv', replace(file_name[:-5], 'videos', ''),
          split_part(file_name[:-6], '_', 1)) AS region,
       'staging/' || if(file_type = 'csv', region || 'videos.csv', file_name) AS staging_key,
       list_contains(known, region) AS is_known
FROM staged_files, (SELECT list(region) AS known FROM ingested_regions)
WHERE file_name LIKE '%.csv' OR file_name LIKE '%.json'
