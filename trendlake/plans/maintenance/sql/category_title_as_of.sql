SELECT e.video_id, e.trending_date, e.region, e.category_id,
       arg_max(o.category_title, o.ingestion_date) AS category_title,
       max(o.ingestion_date) AS title_date
FROM entries e
LEFT JOIN observed_titles o
  ON o.region = e.region AND o.category_id = e.category_id AND o.ingestion_date <= e.trending_date
GROUP BY ALL
