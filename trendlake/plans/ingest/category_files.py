"""Validate staged category JSON files and write the valid ones to the landing zone, flattened."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.functions import parsing
from trendlake.operators.sizing import repartition_small_scan
from trendlake.plans.ingest.staging import FILE_COLUMNS, filter_regional_files
from trendlake.scratch import materialize
from trendlake.sources.landing import LandingZone, document_path
from trendlake.sources.text_files import write_text_files

# Read the snippet as a map to distinguish a missing key from an explicit JSON null.
_STAGED_SCHEMA = "items: array<struct<id: string, snippet: map<string, string>>>"

_LANDED_JSON_OPTIONS = {"pretty": "true", "ignoreNullFields": "false"}


def parse_files(staged_df: DataFrame) -> DataFrame:
    """Parse and materialize one row per file, with flattened ``categories`` and any ``error``."""
    items = F.col("document.items")
    has_missing_id = F.exists(
        "categories", lambda category: category["category_id"].isNull()
    )
    error = (
        F.when(~F.is_valid_utf8("text"), "not valid UTF-8")
        .when(F.isnull("document"), "not a single JSON object")
        .when(items.isNull(), "no array of items")
        .when(has_missing_id, "an item has no integer id")
        .when(F.exists(items, _is_title_missing), "an item has no title")
    )
    files_df = (
        repartition_small_scan(filter_regional_files(staged_df, "json"))
        .withColumn("text", F.col("content").cast("string"))
        .withColumn(
            "document", parsing.parse_json_document(F.col("text"), _STAGED_SCHEMA)
        )
        .withColumn("categories", F.transform(items, _flatten_category))
        .select(
            *FILE_COLUMNS,
            F.array_size("categories").alias("category_count"),
            "categories",
            error.alias("error"),
        )
    )
    return materialize(files_df, "category-files")


def validate_files(files_df: DataFrame) -> DataFrame:
    """Return each file's category count as ``row_count`` and its validation ``error``, if any."""
    row_count = F.col("category_count").cast("long").alias("row_count")
    return files_df.select(
        *FILE_COLUMNS, F.lit("json").alias("file_type"), row_count, "error"
    )


def filter_accepted(files_df: DataFrame) -> DataFrame:
    """Keep the files that passed validation."""
    return files_df.filter("error IS NULL")


def land_files(accepted_files: DataFrame, zone: LandingZone) -> None:
    """Write each file as one JSON document under ``json/{region}/{date}/``."""
    write_text_files(
        accepted_files,
        zone.root,
        path=document_path(F.col("region"), F.col("ingestion_date"), F.col("file_id")),
        text=F.to_json(
            F.struct("region", "category_count", "categories"), _LANDED_JSON_OPTIONS
        ),
    )


def landed_categories(accepted_files: DataFrame) -> DataFrame:
    """Return one row per category, with its 1-based ``position`` in the source file."""
    return accepted_files.select(
        "*", F.posexplode("categories").alias("offset", "item")
    ).select(
        "file_id",
        (F.col("offset") + 1).alias("position"),
        "region",
        "ingestion_date",
        "item.category_id",
        "item.category_title",
        "item.assignable",
        "category_count",
    )


def _flatten_category(item: Column) -> Column:
    snippet = item["snippet"]
    has_assignable = F.map_contains_key(snippet, "assignable")
    return F.struct(
        parsing.integer(item["id"], "int").alias("category_id"),
        snippet["title"].alias("category_title"),
        F.when(has_assignable, parsing.flag(snippet["assignable"]))
        .otherwise(False)
        .alias("assignable"),
        "region",
    )


def _is_title_missing(item: Column) -> Column:
    return item["snippet"].isNull() | ~F.map_contains_key(item["snippet"], "title")
