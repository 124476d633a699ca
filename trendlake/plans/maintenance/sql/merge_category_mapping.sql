SELECT coalesce(n.region, o.region) AS region,
       coalesce(n.category_id, o.category_id) AS category_id,
       if(n.landed, n.category_title, o.category_title) AS category_title,
       if(n.landed, n.is_assignable, o.is_assignable) AS is_assignable,
       o.category_title AS previous_title,
       CASE WHEN o.processed_at IS NULL THEN 'inserted'
            WHEN n.landed IS NULL THEN 'kept'
            WHEN n.category_title IS DISTINCT FROM o.category_title
              OR n.is_assignable IS DISTINCT FROM o.is_assignable THEN 'updated'
            ELSE 'unchanged' END AS action
FROM region_categories o
FULL JOIN (SELECT *, true AS landed FROM latest_categories) n
  ON n.region IS NOT DISTINCT FROM o.region AND n.category_id IS NOT DISTINCT FROM o.category_id
