WITH counted AS (FROM chart_rows SEMI JOIN ingested_regions USING (region)),
shares AS (
    SELECT c.category_title, r.region, count(*) AS row_count,
           100 * count(*) FILTER (c.region = r.region) / any_value(r.total) AS share
    FROM counted c, (SELECT region, count(*) AS total FROM counted GROUP BY region) r
    GROUP BY ALL
)
SELECT category_title, row_count,
       pct['US'] AS us_pct, pct['GB'] AS gb_pct, pct['CA'] AS ca_pct, pct['DE'] AS de_pct,
       pct['FR'] AS fr_pct, pct['IN'] AS in_pct, pct['JP'] AS jp_pct, pct['KR'] AS kr_pct,
       pct['MX'] AS mx_pct, pct['RU'] AS ru_pct
FROM (SELECT category_title, row_count, map(list(region), list(share)) AS pct FROM shares GROUP BY ALL)
