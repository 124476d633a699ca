"""Structured Streaming file source for newly arrived files."""

from pyspark.sql import DataFrame, SparkSession

_BATCH_BYTES_PER_CORE = 128 << 20

# By default, Spark ignores a new file whose timestamp is over a week older than the latest file's.
_MAX_FILE_AGE = "36500d"


def read_file_stream(
    spark: SparkSession, path: str, file_format: str, schema: str, **options: str
) -> DataFrame:
    """Stream files as they arrive at ``path``.

    The micro-batch size limit scales with the cluster's parallelism, regardless of backlog size.
    """
    batch_bytes = spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
    reader = spark.readStream.format(file_format).schema(schema).options(**options)
    return reader.load(path, maxBytesPerTrigger=batch_bytes, maxFileAge=_MAX_FILE_AGE)
