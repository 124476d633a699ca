"""Clean raw chart records into the typed fact table, one row per video, day and region."""

import functools
import logging
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from trendlake.functions import parsing
from trendlake.functions.measures import with_fact_measures
from trendlake.operators.sizing import fits_broadcast, get_task_count
from trendlake.operators.top import SortOrder, keep_first
from trendlake.schemas import (
    CHART_FIELDS,
    COUNT_FIELDS,
    ENTRY_KEY,
    FLAG_FIELDS,
    LANDED_FIELDS,
)
from trendlake.session import get_rows_per_task
from trendlake.sources.table import Layout, ParquetTable, as_arranged, cluster_by_video

log = logging.getLogger(__name__)

FACT_COLUMNS = [
    *ENTRY_KEY,
    "title",
    "channel_title",
    "category_id",
    "published_at",
    "tags_array",
    "tag_count",
    *COUNT_FIELDS,
    *FLAG_FIELDS,
    "description",
    "title_length",
    "description_length",
    "engagement_rate",
    "like_ratio",
    "year",
    "month",
]

# Parsers for the raw fields whose target type is not string.
PARSERS = {
    "trending_date": parsing.chart_day,
    "category_id": functools.partial(parsing.integer, sql_type="int"),
    "publish_time": parsing.instant,
    **dict.fromkeys(COUNT_FIELDS, parsing.integer),
    **dict.fromkeys(FLAG_FIELDS, parsing.flag),
}


def parse_field(field: str) -> Column:
    """Parse a raw field to its target type, returning null if it is empty or malformed."""
    return PARSERS[field](F.col(field))


def rejection_reason() -> Column:
    """Return the reason a raw record fails validation, or null if it is valid."""

    def is_missing(field: str) -> Column:
        return F.coalesce(field, F.lit("")) == ""

    views = parse_field("views")
    return (
        F.when(is_missing("video_id"), "missing_video_id")
        .when(views >= 0, None)
        .when(views < 0, "negative_views")
        .when(is_missing("views"), "missing_views")
        .otherwise("bad_views")
    )


def filter_valid_records(raw_df: DataFrame) -> DataFrame:
    """Keep valid records and convert empty strings to null, since CSV cannot distinguish them."""
    return raw_df.filter(rejection_reason().isNull()).replace("", None, LANDED_FIELDS)


def repartition_by_output_file(raw_df: DataFrame) -> tuple[DataFrame, Layout | None]:
    """Prepare a raw scan for cleaning and return it with the layout for writing the cleaned rows.

    Large inputs are repartitioned by target output file (``_file``), so one shuffle serves both
    deduplication and the write. If a skewed video exceeds the per-task row limit, the input is
    returned unchanged so that duplicates can be reduced before the shuffle.
    """
    if fits_broadcast(raw_df):
        return raw_df, None
    spark = raw_df.sparkSession
    rows_per_task = get_rows_per_task(raw_df.sparkSession)
    partition_hash = F.xxhash64(
        F.trunc(parse_field("trending_date"), "month"), F.nvl("region", F.lit(""))
    )
    video_counts_df = raw_df.groupBy(
        partition_hash.alias("partition"), F.hash("video_id")
    ).count()
    partition_sizes_df = video_counts_df.groupBy("partition").agg(
        F.sum("count").alias("n"), F.max("count").alias("most")
    )
    total_rows, max_partition_rows, max_video_rows = partition_sizes_df.agg(
        F.sum("n"), F.max("n"), F.max("most")
    ).first()
    if not total_rows or max_video_rows > rows_per_task:
        return raw_df, None
    file_id = F.xxhash64(
        partition_hash,
        F.pmod(
            F.hash("video_id"), F.lit(math.ceil(max_partition_rows / rows_per_task))
        ),
    )
    # Over-partition to reduce the chance that two full-size files hash to the same task.
    num_tasks = get_task_count(spark, total_rows, rows_per_task / 4)
    return (
        cluster_by_video(raw_df)
        .withColumn("_file", file_id)
        .repartition(num_tasks, "_file"),
        as_arranged,
    )


def deduplicate_records(valid_df: DataFrame, *tiebreakers: str) -> DataFrame:
    """Keep one record per video, day and region.

    Prefers the latest ingestion date, then the highest view count. Ties are broken on the raw field
    values, so the result is independent of read order. ``tiebreakers`` resolve any remaining ties.
    """
    keyed_df = valid_df.withColumns(
        {"_day": parse_field("trending_date"), "_views": parse_field("views")}
    )
    order_by = deduplication_order(
        "ingestion_date", "_views", *CHART_FIELDS, *tiebreakers
    )
    file_key = ["_file"] if "_file" in valid_df.columns else []
    return keep_first(
        keyed_df, [*file_key, "video_id", "_day", "region"], order_by
    ).drop("_day", "_views")


def deduplication_order(
    ingestion_date_col: str, views_col: str, *tiebreakers: Column | str
) -> SortOrder:
    """Return the sort order that puts the record to keep first among duplicates of a key."""
    return [
        F.desc_nulls_last(ingestion_date_col),
        F.desc(views_col),
        *map(F.asc_nulls_last, tiebreakers),
    ]


def to_facts(valid_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert valid records to typed fact rows, passing through ``extra_cols`` at the end."""
    column_exprs = {
        **{field: parse_field(field) for field in PARSERS},
        "title": F.trim("title"),
        "channel_title": F.trim("channel_title"),
        "tags_array": parsing.tag_list(F.col("tags")),
        "description": F.coalesce(F.trim("description"), F.lit("")),
    }
    typed_df = valid_df.withColumns(column_exprs).withColumnRenamed(
        "publish_time", "published_at"
    )
    return with_fact_measures(typed_df).select(*FACT_COLUMNS, *extra_cols)


def with_processed_at(df: DataFrame) -> DataFrame:
    """Add a ``processed_at`` column with the current timestamp."""
    return df.withColumn("processed_at", F.current_timestamp())


def clean_records(raw_df: DataFrame) -> DataFrame:
    """Validate, deduplicate and convert raw records to fact rows with ``processed_at``.

    Validation runs before deduplication, so an invalid duplicate cannot replace a valid record.
    """
    return with_processed_at(
        to_facts(deduplicate_records(filter_valid_records(raw_df)))
    )


def observe_count(raw_df: DataFrame) -> tuple[DataFrame, Callable[[int], int]]:
    """Attach a row count observation and return the DataFrame and a getter for the raw count.

    The getter takes the cleaned row count. If that is zero, Spark discards the scan stage and its
    observed metrics, so the getter falls back to a separate ``count()``.
    """
    log.info("Raw CSV schema: %s", raw_df.schema.simpleString())
    observation = Observation()
    observed_df = raw_df.observe(observation, F.count("*").alias("rows"))
    return observed_df, lambda cleaned_count: (
        observation.get["rows"] if cleaned_count else raw_df.count()
    )


def run_clean_job(raw_df: DataFrame, fact_table: ParquetTable) -> dict[str, int]:
    """Overwrite the fact partitions covered by the raw records, so reruns are idempotent."""
    raw_df, layout = repartition_by_output_file(raw_df)
    raw_df, get_raw_count = observe_count(raw_df)
    cleaned_count = fact_table.replace_partitions(clean_records(raw_df), layout)
    counts = {"raw_rows": get_raw_count(cleaned_count), "cleaned_rows": cleaned_count}
    log.info(
        "Cleaned %(raw_rows)d landed records into %(cleaned_rows)d fact rows", counts
    )
    return counts
