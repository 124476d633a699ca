SELECT region, year, month, count(*) AS charts,
       min(views) AS lowest_views, median(views) AS median_views, max(views) AS highest_views
FROM ranked_entries
WHERE trending_rank = 10
GROUP BY ALL
