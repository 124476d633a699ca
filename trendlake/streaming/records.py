"""Streaming ingestion of landing zone files into the fact and category tables.

Each micro-batch lists new files, which are then read with the same readers as the batch jobs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from trendlake.operators.joins import union_all
from trendlake.plans.warehouse import categories, clean
from trendlake.plans.warehouse.deliveries import delivered_facts, merge_records
from trendlake.plans.warehouse.lake import Lake
from trendlake.schemas import ENTRY_KEY, FACT_PARTITIONS
from trendlake.scratch import materialize
from trendlake.sources.inputs import create_empty_input
from trendlake.sources.landing import LandingZone
from trendlake.sources.table import ParquetTable
from trendlake.streaming.sinks import foreach_batch


def append_facts(
    files_df: DataFrame, zone: LandingZone, table: ParquetTable
) -> DataStreamWriter:
    """Cast valid records to the fact schema and append them exactly once.

    Each micro-batch creates a marker file before writing. If it is retried after an interruption,
    it finds the marker and replaces any rows written by the previous attempt.
    """

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        facts_df = _build_append_rows(zone.read_records(batch_df), batch_id)
        start_marker = table.location / "_begun" / str(batch_id)
        if start_marker.exists():
            table.upsert(materialize(facts_df, "batch"), ["_batch_id"])
        else:
            start_marker.create_text()
            table.append(facts_df)

    return foreach_batch(files_df, append_batch)


def appended_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the target table for :func:`append_facts`; it reads as empty until first written."""
    empty_df = _build_append_rows(create_empty_input(spark, "landed_videos"), 0)
    return ParquetTable(spark, path, FACT_PARTITIONS, empty_df.schema)


def compute_landing_totals(table: ParquetTable) -> DataFrame:
    """Compute the row count, total views and trending date range per region and ingestion date."""
    grouped = table.read().groupBy("region", "ingestion_date")
    return grouped.agg(
        F.count("*").alias("row_count"),
        F.sum("views").alias("total_views"),
        F.min("trending_date").alias("first_date"),
        F.max("trending_date").alias("last_date"),
    )


def upsert_facts(
    files_df: DataFrame, zone: LandingZone, table: ParquetTable
) -> DataStreamWriter:
    """Upsert the highest-precedence record per key, rewriting only the partitions that change."""
    return foreach_batch(
        files_df, lambda df, _: merge_records(zone.read_records(df), table)
    )


def upserted_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the target table for :func:`upsert_facts`; it reads as empty until first written."""
    table = ParquetTable(spark, path, FACT_PARTITIONS)
    if table.exists():
        return table
    empty_df = delivered_facts(create_empty_input(spark, "landed_videos"))
    return ParquetTable(spark, path, FACT_PARTITIONS, empty_df.schema)


def get_upserted_records(table: ParquetTable) -> DataFrame:
    """Return the key, ingestion date and main columns of each record in an upserted fact table."""
    return table.read().select(
        *ENTRY_KEY,
        "_delivered.ingestion_date",
        "title",
        "channel_title",
        "views",
        "likes"
    )


def maintain_categories(
    files_df: DataFrame, zone: LandingZone, lake: Lake
) -> DataStreamWriter:
    """Merge each micro-batch of category documents into the dimension and its global rollup."""

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        categories.run_category_job(zone.read_documents(batch_df), lake)

    return foreach_batch(files_df, merge_batch)


def read_category_dimension(lake: Lake) -> DataFrame:
    """Read the category dimension, or return an empty DataFrame if it does not exist yet."""
    if lake["category_mapping"].exists():
        return lake["category_mapping"].read()
    return categories.get_latest_mapping(
        create_empty_input(lake.spark, "landed_categories")
    )


def union_category_tables(lake: Lake) -> DataFrame:
    """Union both category tables, recording each row's source table in ``table_name``."""
    mapping_df = read_category_dimension(lake)
    table = lake["global_categories"]
    rollup_df = (
        table.read()
        if table.exists()
        else categories.build_global_categories(mapping_df)
    )
    return union_all(
        mapping_df.withColumn("table_name", F.lit("category_mapping")),
        rollup_df.withColumn("table_name", F.lit("global_categories")),
    ).select(
        "table_name", *categories.MAPPING_COLUMNS, "available_regions", "region_count"
    )


def _build_append_rows(records_df: DataFrame, batch_id: int) -> DataFrame:
    facts_df = clean.to_facts(clean.filter_valid_records(records_df), "ingestion_date")
    return clean.with_processed_at(facts_df).withColumn(
        "_batch_id", F.lit(batch_id).cast("long")
    )
