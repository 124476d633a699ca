SELECT video_id, region, min(trending_date) AS first_date, max(trending_date) AS last_date,
       count(*)::INT AS chart_days, min(trending_rank) AS best_rank,
       first(trending_date ORDER BY trending_rank, trending_date) AS best_rank_date,
       first(views ORDER BY trending_date) AS first_views,
       last(views ORDER BY trending_date) - first_views AS views_gained,
       first(days_to_trend ORDER BY trending_date) AS days_to_trend,
       count(DISTINCT title)::INT AS titles
FROM ranked_entries
GROUP BY video_id, region
