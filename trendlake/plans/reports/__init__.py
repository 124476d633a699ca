"""Reports on categories, regions, engagement, channels and chart movement.

Reports take chart rows with their measures, such as the enriched table. A parameter named
``categorized_df`` also requires ``category_title``. Standard window functions run only over
aggregated rows or one video's history in one region, so their partition size is bounded by the
number of dates or categories.
"""
