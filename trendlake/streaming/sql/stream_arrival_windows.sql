SELECT to_timestamp(start) AS window_start, file_type, to_timestamp(start + 3600) AS window_end,
       count(*) AS file_count, sum(size)::BIGINT AS total_bytes
FROM (SELECT *, 900 * (floor(epoch(sent_at) / 900) - unnest(range(4))) AS start FROM routed_files)
GROUP BY start, file_type
