"""Read job inputs with their declared schemas."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.functions.parsing import url_decode_path
from trendlake.schemas import INPUT_SCHEMAS
from trendlake.sources.file_stream import read_file_stream


def read_input(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the input table ``{tables_dir}/{name}.parquet``, which may be a file or a folder."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(
        f"{tables_dir}/{name}.parquet"
    )


def create_empty_input(spark: SparkSession, name: str) -> DataFrame:
    """Create an empty DataFrame with the schema of an input table."""
    return spark.createDataFrame([], INPUT_SCHEMAS[name]).limit(0)


def stream_input(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Stream an input table: existing files first, then new files as they arrive."""
    # The streaming source treats a plain path as a folder; a glob can also match a single file.
    pattern = f"{tables_dir}/{{{name}}}.parquet"
    return read_file_stream(spark, pattern, "parquet", INPUT_SCHEMAS[name])


def read_staging_folder(
    spark: SparkSession, folder: str, run_at: datetime
) -> DataFrame:
    """Read the files in a staging folder as ``staged_files`` rows for one ingest run."""
    file_name = url_decode_path(F.col("_metadata.file_name"))
    files = spark.read.format("binaryFile").load(folder)
    return files.select(
        F.shiftrightunsigned(F.xxhash64(F.lit(run_at), file_name), 1).alias("file_id"),
        F.lit(run_at).alias("run_at"),
        file_name.alias("file_name"),
        "content",
    )
