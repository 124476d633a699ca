SELECT d.region, d.category_title, d.trending_date, d.entries,
       count(*) AS entries_7d, count(DISTINCT e.video_id) AS videos_7d, avg(e.views) AS avg_views_7d
FROM (SELECT region, category_title, trending_date, count(*) AS entries FROM entries GROUP BY ALL) d
JOIN entries e
  ON e.region = d.region AND e.category_title IS NOT DISTINCT FROM d.category_title
 AND e.trending_date BETWEEN d.trending_date - 6 AND d.trending_date
GROUP BY ALL
