"""Load history checks: late-arriving rows, corrections and row count anomalies."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlake.functions.aggregates import percent
from trendlake.functions.measures import with_year_month
from trendlake.functions.utc import utc_date
from trendlake.plans.chart_rows import filter_known_region_and_date
from trendlake.schemas import CHART_KEY, ENTRY_KEY


def compute_arrival_delays(df: DataFrame) -> DataFrame:
    """Count entries per region by the number of days between their chart date and first load.

    ``cumulative_pct`` shows how complete a chart is after that many days, which determines the
    lookback window a daily refresh needs.
    """
    region_window = Window.partitionBy("region")
    cumulative_entries = F.sum("entries").over(region_window.orderBy("days_late"))
    return (
        filter_known_region_and_date(df)
        .groupBy(*ENTRY_KEY)
        .agg(
            F.datediff(utc_date(F.min("processed_at")), "trending_date").alias(
                "days_late"
            )
        )
        .groupBy("region", "days_late")
        .agg(F.count("*").alias("entries"))
        .withColumn(
            "cumulative_pct",
            percent(cumulative_entries, F.sum("entries").over(region_window)),
        )
    )


def summarize_corrections(df: DataFrame) -> DataFrame:
    """Summarize the entries restated by later runs and their view changes per region and month."""
    first_views = F.min_by("views", "processed_at")
    last_views = F.max_by("views", "processed_at")
    entries_df = (
        filter_known_region_and_date(df)
        .groupBy(*ENTRY_KEY)
        .agg(
            (F.min("processed_at") < F.max("processed_at")).alias("is_restated"),
            (last_views - first_views).alias("change"),
        )
    )
    views_change = F.col("change")
    return (
        with_year_month(entries_df)
        .groupBy("region", "year", "month")
        .agg(
            F.count("*").alias("entries"),
            F.count_if("is_restated").alias("restated"),
            F.count_if(views_change > 0).alias("raised"),
            F.count_if(views_change < 0).alias("lowered"),
            F.sum(views_change).alias("net_views_change"),
            F.max(F.abs(views_change)).alias("largest_change"),
        )
    )


def find_chart_size_anomalies(
    df: DataFrame,
    lookback_days: int = 14,
    min_charts: int = 5,
    factor: float = 1.5,
    min_row_diff: int = 10,
) -> DataFrame:
    """Find charts more than ``factor`` times larger or smaller than their region's baseline.

    The baseline is the median row count over the preceding ``lookback_days``, which must contain at
    least ``min_charts`` charts. A small chart suggests a partial load, a large one a load that was
    appended twice. A chart must also differ by at least ``min_row_diff`` rows, because small charts
    routinely vary by more than the factor.
    """
    date_window = Window.partitionBy("region").orderBy(F.unix_date("trending_date"))
    lookback_window = date_window.rangeBetween(-lookback_days, -1)
    row_count = F.col("row_count")
    baseline = F.col("usual_rows")
    has_history = F.count("*").over(lookback_window) >= min_charts
    anomaly_type = F.when(row_count > baseline * factor, "long").when(
        row_count * factor < baseline, "short"
    )
    return (
        filter_known_region_and_date(df)
        .groupBy(*CHART_KEY)
        .agg(F.count("*").alias("row_count"))
        .withColumn(
            "usual_rows",
            F.when(has_history, F.percentile(row_count, 0.5).over(lookback_window)),
        )
        .withColumn("verdict", anomaly_type)
        .filter(F.isnotnull("verdict") & (F.abs(row_count - baseline) >= min_row_diff))
    )
