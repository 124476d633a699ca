"""Channel segmentation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.operators.clustering import with_cluster
from trendlake.plans.chart_rows import get_latest_entries
from trendlake.schemas import COUNT_FIELDS
from trendlake.scratch import materialize


def cluster_channels(rows: DataFrame, n_segments: int = 5) -> DataFrame:
    """Cluster channels by number of videos, mean views and mean engagement, on a log scale."""
    metrics = {
        "videos": F.count_distinct("video_id"),
        "avg_views": F.avg("views"),
        "avg_engagement_rate": F.avg("engagement_rate"),
    }
    channels = (
        get_latest_entries(rows, "channel_title", "engagement_rate", *COUNT_FIELDS)
        .filter("channel_title IS NOT NULL")
        .filter("views > 0 AND likes >= 0 AND dislikes >= 0 AND comment_count >= 0")
        .groupBy("channel_title")
        .agg(*[expr.alias(name) for name, expr in metrics.items()])
    )
    features = [F.log1p(name) for name in metrics]
    return with_cluster(
        materialize(channels, "channels"), features, n_segments, "segment"
    )
