"""Map staged files to regions and build an inventory of the files delivered in each run."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.functions.utc import utc_date
from trendlake.schemas import REGIONS

# File name suffix that follows the region code, by file type.
FILE_SUFFIXES = {"csv": "videos.csv", "json": "_category_id.json"}

# Columns that identify a staged file in logs and landed rows.
FILE_COLUMNS = ["file_id", "run_at", "region", "ingestion_date"]


def filter_regional_files(staged_files: DataFrame, file_type: str) -> DataFrame:
    """Return the files of ``file_type`` that have the exact name expected for a known region."""
    suffix = FILE_SUFFIXES[file_type]
    return staged_files.filter(
        F.col("file_name").isin([region + suffix for region in REGIONS])
    ).select(
        "file_id",
        "run_at",
        F.replace("file_name", F.lit(suffix)).alias("region"),
        utc_date("run_at").alias("ingestion_date"),
        "content",
    )


def build_inventory(staged_files: DataFrame) -> DataFrame:
    """Return the CSV and JSON file sizes and the delivery status for each run and known region."""

    def file_size(file_type: str) -> Column:
        is_expected_file = F.col("file_name") == _expected_file_name(file_type)
        return F.max(F.when(is_expected_file, F.col("bytes"))).alias(
            f"{file_type}_bytes"
        )

    has_csv = F.isnotnull("csv_bytes")
    has_json = F.isnotnull("json_bytes")
    status = (
        F.when(has_csv & has_json, "both")
        .when(has_csv, "csv_only")
        .when(has_json, "json_only")
        .otherwise("none")
    )
    return (
        staged_files.select(
            "run_at", "file_name", F.octet_length("content").cast("long").alias("bytes")
        )
        .withColumn("region", F.explode(F.lit(REGIONS)))
        .groupBy("run_at", "region")
        .agg(file_size("csv"), file_size("json"))
        .withColumn("status", status)
    )


def derive_staging_keys(files: DataFrame) -> DataFrame:
    """Derive the region and staging key of each CSV or JSON file from its name."""
    file_name = F.col("file_name")
    is_csv = F.col("file_type") == "csv"
    stem = F.regexp_replace(file_name, r"\.(?:csv|json)\z", "")
    region = F.when(is_csv, F.replace(stem, F.lit("videos"))).otherwise(
        F.substring_index(stem, "_", 1)
    )
    staged_name = F.when(is_csv, _expected_file_name("csv")).otherwise(file_name)
    return (
        files.filter(file_name.endswith(".csv") | file_name.endswith(".json"))
        .select(
            "file_id",
            "file_name",
            F.substring_index(file_name, ".", -1).alias("file_type"),
        )
        .withColumn("region", region)
        .withColumn("staging_key", F.concat(F.lit("staging/"), staged_name))
        .withColumn("is_known", F.col("region").isin(REGIONS))
    )


def _expected_file_name(file_type: str) -> Column:
    return F.concat("region", F.lit(FILE_SUFFIXES[file_type]))
