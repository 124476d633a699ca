SELECT bucket, object_key, file_type, count(*) AS notifications,
       min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at,
       last(size ORDER BY sent_at, message_id, position) AS size
FROM routed_files
GROUP BY ALL
