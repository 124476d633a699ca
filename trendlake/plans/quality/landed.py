"""Audit landed records using the same validation rules as the clean job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.operators.joins import lookup, union_all
from trendlake.plans.warehouse.clean import (
    PARSERS,
    parse_field,
    rejection_reason,
    filter_valid_records,
)
from trendlake.schemas import CHART_FIELDS, ENTRY_KEY
from trendlake.scratch import materialize


def find_rejected_records(landed_df: DataFrame) -> DataFrame:
    """Return the records that fail validation, unchanged except for an added ``reason`` column."""
    return landed_df.withColumn("reason", rejection_reason()).filter(
        "reason IS NOT NULL"
    )


def count_parse_failures(landed_df: DataFrame) -> DataFrame:
    """Count missing, malformed and successfully parsed values per region and typed field."""
    field_counts = [
        F.struct(
            F.lit(field).alias("field"),
            F.count_if(F.col(field) != "").alias("present"),
            F.count(parse_field(field)).alias("parsed"),
        )
        for field in PARSERS
    ]
    return (
        landed_df.groupBy("region")
        .agg(F.count("*").alias("records"), F.array(field_counts).alias("tallies"))
        .select("region", "records", F.inline("tallies"))
        .select(
            "region",
            "field",
            (F.col("records") - F.col("present")).alias("missing"),
            (F.col("present") - F.col("parsed")).alias("malformed"),
            "parsed",
        )
    )


def reconcile_row_counts(landed_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Count the invalid, duplicate, already stored and new records per region."""
    landed_keys_df = landed_df.select(
        "video_id",
        parse_field("trending_date").alias("trending_date"),
        F.nullif("region", F.lit("")).alias("region"),
        rejection_reason().isNull().alias("is_valid"),
    )
    stored_keys_df = stored_df.select(*ENTRY_KEY, F.lit(True).alias("is_stored"))
    key_counts_df = (
        union_all(landed_keys_df, stored_keys_df)
        .groupBy(*ENTRY_KEY)
        .agg(
            F.count("is_valid").alias("raw"),
            F.count_if("is_valid").alias("valid"),
            F.bool_or("is_stored").alias("is_stored"),
        )
        .filter("raw > 0")
    )
    has_valid_record = F.col("valid") > 0
    clean_count = F.count_if(has_valid_record)
    stored_count = F.count_if(has_valid_record & F.col("is_stored"))
    return key_counts_df.groupBy("region").agg(
        F.sum("raw").alias("raw_rows"),
        (F.sum("raw") - F.sum("valid")).alias("invalid_rows"),
        (F.sum("valid") - clean_count).alias("duplicate_rows"),
        clean_count.alias("clean_rows"),
        stored_count.alias("stored_keys"),
        (clean_count - stored_count).alias("new_keys"),
    )


def find_conflicting_keys(landed_df: DataFrame) -> DataFrame:
    """Find keys whose valid records differ in content. Exact duplicates are not conflicts.

    Duplicate keys are identified first, so only their records' text is shuffled and compared.
    """
    content_cols = [F.coalesce(field, F.lit("")).alias(field) for field in CHART_FIELDS]
    valid_df = filter_valid_records(landed_df).select(
        "video_id",
        parse_field("trending_date").alias("trending_date"),
        "region",
        parse_field("views").alias("views"),
        "ingestion_date",
        F.struct(*content_cols).alias("content"),
    )
    duplicate_keys_df = (
        valid_df.groupBy(*ENTRY_KEY).count().filter("count > 1").drop("count")
    )
    valid_df = lookup(
        valid_df, materialize(duplicate_keys_df, "repeats"), ENTRY_KEY, "left_semi"
    )
    key_stats_df = valid_df.groupBy(*ENTRY_KEY).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("content").alias("versions"),
        F.min("views").alias("min_views"),
        F.max("views").alias("max_views"),
        F.min("ingestion_date").alias("first_ingestion"),
        F.max("ingestion_date").alias("last_ingestion"),
    )
    return key_stats_df.filter("versions > 1")
