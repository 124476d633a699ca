SELECT message_id, position, bucket, object_key, size, route, region, file_date,
       lower(string_split(object_key, '.')[-1]) AS extension
FROM announced_files
