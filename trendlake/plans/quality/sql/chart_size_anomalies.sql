WITH charts AS (SELECT region, trending_date, count(*) AS size FROM chart_entries GROUP BY ALL)
SELECT c.region, c.trending_date, c.size AS row_count, median(earlier.size) AS usual_rows,
       if(row_count > usual_rows, 'long', 'short') AS verdict
FROM charts c
JOIN charts earlier ON earlier.region = c.region
 AND earlier.trending_date BETWEEN c.trending_date - 14 AND c.trending_date - 1
GROUP BY c.region, c.trending_date, c.size
HAVING count(*) >= 5 AND abs(row_count - usual_rows) >= 10
   AND (row_count > usual_rows * 1.5 OR row_count * 1.5 < usual_rows)
