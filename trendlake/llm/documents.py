"""Helpers to read corpus tables and join per-document results back to their source rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.operators.sizing import broadcast_if_small, repartition_small_scan
from trendlake.scratch import materialize

# Processing text is expensive, but so is shuffling it, so only repartition tables up to this size.
_REPARTITION_BYTES_PER_CORE = 4 << 20


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``{tables_dir}/{name}.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def repartition_for_parallelism(docs: DataFrame) -> DataFrame:
    """Repartition a small scan of stored documents so that it uses every core."""
    return repartition_small_scan(docs, _REPARTITION_BYTES_PER_CORE)


def in_fold(fold_index: int, folds: int) -> Column:
    """Check whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold_index)


def document_identity() -> Column:
    """Build a document key that handles null and duplicate ids. Sorts by ``doc_id``, nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("lacks_id"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )


def join_on_identity(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join documents to a narrow ``results`` table with at most one row per ``identity``."""
    materialized = broadcast_if_small(materialize(results, "decisions"))
    return docs.join(materialized, document_identity() == materialized["identity"], how)
