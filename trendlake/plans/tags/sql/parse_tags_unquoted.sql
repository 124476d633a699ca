SELECT video_id, trim(piece, '"') AS tag, count(*) AS occurrences, min(position)::INT AS first_position
FROM (SELECT video_id, unnest(string_split(tags, '|')) AS piece,
             generate_subscripts(string_split(tags, '|'), 1) AS position
      FROM landed_videos
      WHERE video_id != '' AND tags NOT IN ('', '[none]'))
GROUP BY ALL
