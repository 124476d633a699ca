"""Streaming aggregations over typed chart entries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from trendlake.functions.measures import with_measures, with_year_month
from trendlake.operators.joins import union_all
from trendlake.operators.pieces import chunk_groups
from trendlake.operators.sizing import (
    broadcast_if_small,
    measure_group_sizes,
    get_task_count,
)
from trendlake.operators.top import top_n
from trendlake.plans.chart_rows import (
    chart_order,
    get_latest_entries,
    filter_known_region_and_date,
)
from trendlake.schemas import CATEGORY_KEY, CHART_KEY, ENTRY_KEY, MONTH_PARTITIONS
from trendlake.scratch import materialize
from trendlake.session import run_concurrently, get_rows_per_task
from trendlake.sources.inputs import create_empty_input
from trendlake.sources.table import ParquetTable, as_arranged
from trendlake.streaming.sinks import (
    ChangeLog,
    foreach_batch,
    write_to_change_log,
    upsert_to_table,
)

_DISPLAY_COLUMNS = ["title", "channel_title", "views"]
TOP_COLUMNS = [*CHART_KEY, "trending_rank", "video_id", *_DISPLAY_COLUMNS]
_CHART_PARTITION_COLUMNS = [*MONTH_PARTITIONS, "region", "day"]


def summarise_categories(
    entries_df: DataFrame, categories_df: DataFrame, summary_table: ParquetTable
) -> DataStreamWriter:
    """Upsert row count, views, mean engagement and viral count per region, day and category."""
    group_keys = [*CHART_KEY, "category_title"]
    titles_df = broadcast_if_small(
        categories_df.select(*CATEGORY_KEY, "category_title")
    )
    totals_df = (
        with_measures(entries_df)
        .join(titles_df, CATEGORY_KEY, "left")
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("row_count"),
            F.sum("views").alias("total_views"),
            F.avg("engagement_rate").alias("avg_engagement_rate"),
            F.count_if(F.col("engagement_tier") == "viral").alias("viral_rows"),
        )
    )
    return upsert_to_table(with_year_month(totals_df), summary_table, group_keys)


def maintain_top_entries(
    entries_df: DataFrame,
    state_table: ParquetTable,
    top_table: ParquetTable,
    max_rank: int = 10,
) -> DataStreamWriter:
    """Maintain the top ``max_rank`` entries of every chart in ``top_table``.

    A correction can lower a top entry's views and promote any other entry, so ``state_table`` keeps
    the latest version of every entry. It is a narrow table with one partition per chart. Each batch
    reads, ranks and rewrites only the affected charts, and replaying a batch is idempotent.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        state_table.recover()
        candidates_df = _with_chart_day(batch_df)
        if state_table.exists():
            candidates_df = union_all(
                state_table.read_partitions_of(candidates_df), candidates_df
            )
        sizes = measure_group_sizes(candidates_df, CHART_KEY)
        rows_per_task = get_rows_per_task(top_table.spark)
        layout = _repartition_by_chart
        if sizes.largest <= rows_per_task:
            # Every chart fits in one task, so one shuffle covers both deduplication and the write.
            candidates_df = candidates_df.repartition(
                get_task_count(top_table.spark, sizes.total, rows_per_task), *CHART_KEY
            )
            layout = as_arranged
        latest_df = _latest_versions(candidates_df).sortWithinPartitions(*CHART_KEY)
        state_df = materialize(latest_df, "entries", top_table.spark)
        top_df = top_n(state_df, CHART_KEY, chart_order(), max_rank, "trending_rank")
        run_concurrently(
            top_table.spark,
            lambda: state_table.rewrite_partitions(state_df, layout),
            lambda: top_table.upsert(
                top_df.select(*TOP_COLUMNS, *MONTH_PARTITIONS), CHART_KEY
            ),
        )

    return foreach_batch(
        filter_known_region_and_date(entries_df).select(
            *ENTRY_KEY, *_DISPLAY_COLUMNS, "processed_at"
        ),
        process_batch,
    )


def versions_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the state table for :func:`maintain_top_entries`.

    The schema is explicit, so no files are opened to infer it.
    """
    empty_df = _latest_versions(create_empty_input(spark, "chart_entries"))
    return ParquetTable(spark, path, _CHART_PARTITION_COLUMNS, empty_df.schema)


def track_videos(entries_df: DataFrame, change_log: ChangeLog) -> DataStreamWriter:
    """Emit each video's day and region counts and its peak and latest views as new rows arrive.

    The streaming state holds each video's distinct days and regions rather than its rows.
    """
    newest_first = F.struct(
        -F.unix_date("trending_date"), -F.unix_micros("processed_at"), "region"
    )
    videos_df = (
        filter_known_region_and_date(entries_df)
        .groupBy("video_id")
        .agg(
            F.min("trending_date").alias("first_date"),
            F.max("trending_date").alias("last_date"),
            F.size(F.collect_set("trending_date")).alias("chart_days"),
            F.size(F.collect_set("region")).alias("regions"),
            F.max("views").alias("max_views"),
            F.min_by("views", newest_first).alias("latest_views"),
            F.min_by("title", newest_first).alias("latest_title"),
        )
    )
    return write_to_change_log(videos_df, change_log, ["video_id"])


def _latest_versions(df: DataFrame) -> DataFrame:
    return _with_chart_day(get_latest_entries(df, *_DISPLAY_COLUMNS, "processed_at"))


def _with_chart_day(df: DataFrame) -> DataFrame:
    return with_year_month(df).withColumn("day", F.dayofmonth("trending_date"))


def _repartition_by_chart(entries: DataFrame) -> DataFrame:
    """Distribute small charts across all cores and split large charts across several tasks."""
    return chunk_groups(
        entries, _CHART_PARTITION_COLUMNS, get_rows_per_task(entries.sparkSession)
    ).drop("piece")
