SELECT if(grouping(region) = 1, 'all', 'region') AS scope, region,
       count(*) AS row_count, quantile_cont(views, 0.9) AS p90_views
FROM chart_entries
GROUP BY ROLLUP (region)
HAVING count(*) > 0
