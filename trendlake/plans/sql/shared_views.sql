-- The views that the definitions of the queries share, over the input tables.
WITH
ingested_regions AS (
    SELECT unnest(['US', 'GB', 'CA', 'DE', 'FR', 'IN', 'JP', 'KR', 'MX', 'RU']) AS region
),

-- Every stored chart row with its category title and measures.
chart_rows AS (
    SELECT e.*, c.category_title,
           year(trending_date)::INT AS year,
           month(trending_date)::INT AS month,
           len(tags_array)::INT AS tag_count,
           length(title)::INT AS title_length,
           if(views > 0, (likes::DOUBLE + dislikes + comment_count) / views * 100, 0) AS engagement_rate,
           if(likes::DOUBLE + dislikes > 0, likes / (likes::DOUBLE + dislikes) * 100, 0) AS like_ratio,
           make_timestamp(epoch_us(published_at)) AS published_utc,
           (trending_date - published_utc::DATE)::INT AS days_to_trend,
           hour(published_utc)::INT AS publish_hour,
           (dayofweek(published_utc) + 1)::INT AS publish_day_of_week,
           CASE WHEN engagement_rate >= 10 THEN 'viral' WHEN engagement_rate >= 5 THEN 'high'
                WHEN engagement_rate >= 2 THEN 'medium' ELSE 'low' END AS engagement_tier,
           CASE WHEN length(description) > 1000 THEN 'long_form'
                WHEN length(description) > 200 THEN 'standard' ELSE 'minimal' END AS content_type,
           list_distinct([nullif(lower(trim(tag, ' "')), '') FOR tag IN tags_array]) AS tags
    FROM chart_entries e
    LEFT JOIN region_categories c ON c.region = e.region AND c.category_id = e.category_id
),

-- The latest version of each video on each chart.
entries AS (
    SELECT * FROM chart_rows
    WHERE region IS NOT NULL AND trending_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY video_id, trending_date, region ORDER BY processed_at DESC) = 1
),

ranked_entries AS (
    SELECT *, row_number() OVER (
               PARTITION BY region, trending_date ORDER BY views DESC, video_id)::INT AS trending_rank
    FROM entries
),

-- The first row of each video.
debuts AS (
    SELECT * FROM chart_rows
    WHERE trending_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY video_id ORDER BY trending_date, region NULLS LAST, processed_at) = 1
),

video_tags AS (
    SELECT DISTINCT video_id, unnest(tags) AS tag FROM chart_rows
),

-- The tag pairs that three videos share, in both directions.
tag_links AS (
    WITH counted AS (SELECT *, count(*) OVER (PARTITION BY tag) AS videos FROM video_tags)
    SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS shared_videos,
           a.videos AS videos_a, b.videos AS videos_b
    FROM counted a JOIN counted b ON a.video_id = b.video_id AND a.tag != b.tag
    GROUP BY ALL HAVING count(*) >= 3
),

-- Every landed record: its text as the struct "raw", and its parsed values.
parsed_records AS (
    SELECT raw, landed.region AS landed_region, raw.video_id, raw.region, raw.ingestion_date,
           trim(raw.title, ' ') AS title,
           trim(raw.channel_title, ' ') AS channel_title,
           coalesce(trim(raw.description, ' '), '') AS description,
           if(raw.tags = '[none]', [], string_split(raw.tags, '|')) AS tags_array,
           if(regexp_full_match(raw.trending_date, '\d\d\.\d\d\.\d\d'),
              try_strptime('20' || raw.trending_date, '%Y.%d.%m')::DATE, NULL) AS trending_date,
           if(regexp_full_match(raw.publish_time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d\.\d{3}Z'),
              TRY_CAST(raw.publish_time AS TIMESTAMPTZ), NULL) AS published_at,
           if(regexp_full_match(raw.category_id, ' *[+-]?[0-9]+ *'),
              TRY_CAST(raw.category_id AS INT), NULL) AS category_id,
           if(regexp_full_match(COLUMNS('^(views|likes|dislikes|comment_count)$'), ' *[+-]?[0-9]+ *'),
              TRY_CAST(COLUMNS('^(views|likes|dislikes|comment_count)$') AS BIGINT), NULL) AS '\0',
           MAP {'true': true, 'false': false}[lower(COLUMNS('^.*_(disabled|removed)$'))] AS '\0'
    FROM (SELECT landed FROM landed_videos landed),
         LATERAL (SELECT nullif(COLUMNS(*), '') FROM (SELECT unnest(landed))) raw
),

valid_records AS (
    SELECT * FROM parsed_records WHERE video_id IS NOT NULL AND views >= 0
),

-- The winning valid record of each key, with the fact measures.
cleaned AS (
    SELECT *,
           len(tags_array)::INT AS tag_count,
           length(title)::INT AS title_length,
           length(description)::INT AS description_length,
           if(views > 0, (likes::DOUBLE + dislikes + comment_count) / views * 100, 0) AS engagement_rate,
           if(likes::DOUBLE + dislikes > 0, likes / (likes::DOUBLE + dislikes) * 100, 0) AS like_ratio,
           year(trending_date)::INT AS year,
           month(trending_date)::INT AS month
    FROM valid_records
    QUALIFY row_number() OVER (
        PARTITION BY video_id, trending_date, region
        ORDER BY ingestion_date DESC NULLS LAST, views DESC, raw) = 1
),

category_elements AS (
    SELECT object_key, ingestion_date, document.region, unnest(document.categories, recursive := true)
    FROM (
        SELECT object_key, ingestion_date, from_json(if(json_valid(body), body, NULL), '{
            "region": "VARCHAR",
            "categories": [{"category_id": "INT", "category_title": "VARCHAR", "assignable": "BOOL"}]
        }') AS document
        FROM landed_categories)
),

latest_categories AS (
    SELECT region, category_id, category_title, assignable AS is_assignable
    FROM category_elements
    QUALIFY row_number() OVER (
        PARTITION BY region, category_id
        ORDER BY ingestion_date DESC, category_title NULLS LAST, assignable DESC NULLS LAST) = 1
),

observed_titles AS (
    SELECT region, category_id, ingestion_date, min(category_title) AS category_title
    FROM category_elements
    WHERE region IS NOT NULL AND category_id IS NOT NULL AND category_title IS NOT NULL
    GROUP BY ALL
),

-- The monthly summary of the cleaned records under the landed categories.
landed_summary AS (
    SELECT f.region, year, month, category_title,
           count(*) AS video_count,
           sum(views)::BIGINT AS total_views,
           avg(views) AS avg_views,
           avg(engagement_rate) AS avg_engagement_rate,
           avg(trending_date - make_timestamp(epoch_us(published_at))::DATE) AS avg_days_to_trend,
           count(DISTINCT channel_title) AS unique_channels
    FROM cleaned f
    LEFT JOIN latest_categories c ON c.region = f.region AND c.category_id = f.category_id
    GROUP BY ALL
),

-- Every file of every notification. Keys are taken to decode to valid UTF-8.
announced_files AS (
    SELECT message_id, sent_at, position::INT AS position, record.s3.bucket.name AS bucket,
           url_decode(replace(record.s3.object.key, '+', ' ')) AS object_key,
           coalesce(record.s3.object.size, 0) AS size,
           CASE WHEN size = 0 THEN 'empty'
                WHEN object_key LIKE 'csv/%.csv' THEN 'csv'
                WHEN object_key LIKE 'json/%.json' THEN 'json'
                ELSE 'unsupported' END AS route,
           string_split(object_key, '/') AS pieces,
           if(route IN ('csv', 'json'), if(len(pieces) >= 3, pieces[2], 'unknown'), NULL) AS region,
           if(route IN ('csv', 'json'), if(len(pieces) >= 4, pieces[3], 'unknown'), NULL) AS file_date
    FROM (SELECT *, unnest(records) AS record, generate_subscripts(records, 1) AS position
          FROM file_events)
),

-- The routed files, each message counted once.
routed_files AS (
    SELECT DISTINCT * RENAME (route AS file_type) FROM announced_files WHERE route IN ('csv', 'json')
)
