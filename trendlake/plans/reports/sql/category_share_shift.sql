WITH sides AS (
    SELECT region, year * 12 + month - 1 + shift AS period, category_title, shift
    FROM entries, (VALUES (0), (1)) shifts(shift)
),
counts AS (
    SELECT region, period, category_title,
           count(*) FILTER (shift = 0) AS now, count(*) FILTER (shift = 1) AS earlier,
           sum(now) OVER (PARTITION BY region, period) AS total_now,
           sum(earlier) OVER (PARTITION BY region, period) AS total_earlier
    FROM sides
    GROUP BY region, period, category_title
)
SELECT region, (period // 12)::INT AS year, (period % 12 + 1)::INT AS month, category_title,
       now AS entries, earlier AS previous_entries,
       100 * now / total_now AS share_pct, 100 * earlier / total_earlier AS previous_share_pct,
       ['down', 'same', 'up'][2 + sign(now * total_earlier - earlier * total_now)] AS direction
FROM counts
WHERE total_now > 0 AND total_earlier > 0
