SELECT video_id, trending_date, region, ingestion_date, views,
       CASE WHEN coalesce(video_id, '') = '' THEN 'missing_video_id'
            WHEN coalesce(views, '') = '' THEN 'missing_views'
            WHEN NOT regexp_full_match(views, ' *[+-]?[0-9]+ *')
              OR TRY_CAST(views AS BIGINT) IS NULL THEN 'bad_views'
            WHEN TRY_CAST(views AS BIGINT) < 0 THEN 'negative_views' END AS reason
FROM landed_videos
WHERE reason IS NOT NULL
