SELECT region, category_id, category_title, is_assignable FROM latest_categories
