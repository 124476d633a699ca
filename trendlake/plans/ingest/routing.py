"""Route S3 new-file notifications to the job that processes each file type."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.functions import parsing
from trendlake.session import run_concurrently
from trendlake.sources.table import ParquetTable

log = logging.getLogger(__name__)

# Maps each landed file type to the job that processes it.
JOBS_BY_ROUTE = {"csv": "clean", "json": "categories"}


def route_events(events_df: DataFrame) -> DataFrame:
    """Return one row per file in the events, with its ``route``: csv, json, empty or unsupported.

    A non-empty file is routed if its key prefix and extension both match a supported type. Its
    region and date are then parsed from ``{type}/{region}/{date}/{name}``, defaulting to "unknown"
    where the key lacks that directory.
    """
    key = F.col("object_key")
    key_segments = F.split("object_key", "/")
    route = F.when(F.col("size") == 0, "empty")
    for file_type in JOBS_BY_ROUTE:
        route = route.when(
            key.startswith(f"{file_type}/") & key.endswith(f".{file_type}"), file_type
        )

    def get_directory(depth: int) -> Column:
        dir_name = F.when(
            F.size(key_segments) > depth + 1, F.get(key_segments, depth)
        ).otherwise("unknown")
        return F.when(_is_routed(), dir_name)

    files_df = events_df.select(
        "*", F.posexplode("records").alias("offset", "record")
    ).select(
        "message_id",
        "sent_at",
        (F.col("offset") + 1).alias("position"),
        F.col("record.s3.bucket.name").alias("bucket"),
        parsing.url_decoded(F.col("record.s3.object.key")).alias("object_key"),
        F.zeroifnull("record.s3.object.size").alias("size"),
    )
    return files_df.withColumn("route", route.otherwise("unsupported")).withColumns(
        {
            "region": get_directory(1),
            "file_date": get_directory(2),
            "extension": F.lower(F.substring_index(key, ".", -1)),
        }
    )


def job_requests(routes_df: DataFrame) -> DataFrame:
    """Build one request per routed file, with the ``job`` that should process it."""
    job = F.coalesce(
        *[
            F.when(F.col("route") == file_type, job_name)
            for file_type, job_name in JOBS_BY_ROUTE.items()
        ]
    )
    requests_df = routes_df.filter(_is_routed()).withColumn("job", job)
    return requests_df.withColumnRenamed("route", "file_type").drop("extension")


def dispatch(
    routes_df: DataFrame, requests_table: ParquetTable, skipped_table: ParquetTable
) -> None:
    """Queue a job request for each routed file, and record the skipped files with the reason."""
    row_counts = run_concurrently(
        routes_df.sparkSession,
        lambda: requests_table.append(job_requests(routes_df)),
        lambda: skipped_table.append(
            routes_df.filter(~_is_routed()).drop("region", "file_date")
        ),
    )
    log.info("Requested %d jobs and skipped %d files", *row_counts)


def _is_routed() -> Column:
    return F.col("route").isin(*JOBS_BY_ROUTE)
