SELECT video_id, trending_date, region, title, channel_title, category_id, published_at,
       tags_array, tag_count, views, likes, dislikes, comment_count,
       comments_disabled, ratings_disabled, video_error_or_removed,
       description, title_length, description_length, engagement_rate, like_ratio, year, month
FROM cleaned
