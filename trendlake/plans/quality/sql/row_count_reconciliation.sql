WITH marked AS (
    SELECT region, (video_id, trending_date) AS entry,
           (video_id IS NOT NULL AND views >= 0) IS TRUE AS is_valid,
           EXISTS (FROM chart_entries e
                   WHERE e.video_id = r.video_id
                     AND e.trending_date IS NOT DISTINCT FROM r.trending_date
                     AND e.region IS NOT DISTINCT FROM r.region) AS is_stored
    FROM parsed_records r
)
SELECT region,
       count(*) AS raw_rows,
       count(*) FILTER (NOT is_valid) AS invalid_rows,
       count(*) FILTER (is_valid) - count(DISTINCT entry) FILTER (is_valid) AS duplicate_rows,
       count(DISTINCT entry) FILTER (is_valid) AS clean_rows,
       count(DISTINCT entry) FILTER (is_valid AND is_stored) AS stored_keys,
       count(DISTINCT entry) FILTER (is_valid AND NOT is_stored) AS new_keys
FROM marked
GROUP BY region
