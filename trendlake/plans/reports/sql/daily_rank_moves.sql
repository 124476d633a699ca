SELECT e.video_id, e.trending_date, e.region, e.trending_rank,
       CASE WHEN p.video_id IS NULL THEN 'new'
            WHEN p.trending_date = e.trending_date - 1 THEN 'stayed' ELSE 'returned' END AS status,
       p.trending_rank - e.trending_rank AS rank_change,
       e.views - p.views AS views_gained,
       (e.views - p.views) / (e.trending_date - p.trending_date) AS gain_per_day
FROM ranked_entries e
ASOF LEFT JOIN ranked_entries p
  ON p.video_id = e.video_id AND p.region = e.region AND p.trending_date < e.trending_date
