"""Streaming jobs over new-file notifications. Redeliveries are counted once, however late."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from trendlake.operators.joins import null_safe_join
from trendlake.plans.ingest.routing import job_requests, route_events
from trendlake.scratch import materialize
from trendlake.sources.table import ParquetTable
from trendlake.streaming.sinks import ChangeLog, foreach_batch, write_to_change_log

LEDGER_PARTITIONS = ["file_day"]
READINESS_KEY = ["region", "file_date"]
WINDOW_KEY = ["window_start", "file_type"]
BURST_GAP_SECONDS = 600

_FILE_KEY = ["bucket", "object_key", "file_type", *LEDGER_PARTITIONS]
_SLOT_KEY = ["region", "slot_start"]
_DATE_PATTERN = r"^20\d\d-(0[1-9]|1[0-2])-[0-3]\d"


def new_requests(events_df: DataFrame) -> DataFrame:
    """Deduplicate events by message ID and build one job request per routed file."""
    return job_requests(route_events(events_df.dropDuplicates(["message_id"])))


def route_to_ledger(
    events_df: DataFrame, request_log: ChangeLog, ledger: ParquetTable
) -> DataStreamWriter:
    """Write each batch's job requests and upsert one ledger row per announced file.

    Each ledger row stores the ID of the last batch applied to it, so a replayed batch is not
    counted twice. The ledger is partitioned by the date in the object key, and only the rows for
    files in the batch are re-aggregated.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = request_log.write(batch_df, batch_id).select(
            "bucket",
            "object_key",
            "file_type",
            F.regexp_substr("file_date", F.lit(_DATE_PATTERN)).alias("file_day"),
            F.lit(1).alias("notifications"),
            F.col("sent_at").alias("first_sent_at"),
            F.struct("sent_at", "message_id", "position", "size").alias("latest"),
            F.lit(batch_id).cast("long").alias("batch_id"),
        )
        existing_df = ledger.read_matches(incoming_df, _FILE_KEY)
        applied_keys_df = existing_df.filter(F.col("batch_id") >= batch_id).select(
            *_FILE_KEY
        )
        updates_df = null_safe_join(
            _aggregate_by_file(incoming_df), applied_keys_df, _FILE_KEY, "left_anti"
        )
        ledger.upsert(
            materialize(
                _aggregate_by_file(existing_df.unionByName(updates_df)), "files"
            ),
            _FILE_KEY,
        )

    return foreach_batch(new_requests(events_df), process_batch)


def get_announced_files(ledger: ParquetTable) -> DataFrame:
    """Return each ledger file's notification count, first and last send times, and latest size."""
    return ledger.read().select(
        "bucket",
        "object_key",
        "file_type",
        "notifications",
        "first_sent_at",
        F.col("latest.sent_at").alias("last_sent_at"),
        "latest.size",
    )


def track_readiness(events_df: DataFrame, change_log: ChangeLog) -> DataStreamWriter:
    """Emit the first CSV and JSON arrival times per region and day, and when both were available.

    A redelivery cannot change the earliest timestamp, so no deduplication state is needed.
    """

    def first_arrival_time(file_type: str) -> Column:
        return F.min(F.when(_is_file_type(file_type), F.col("sent_at"))).alias(
            f"{file_type}_at"
        )

    has_both_files = F.isnotnull("csv_at") & F.isnotnull("json_at")
    arrivals_df = (
        job_requests(route_events(events_df))
        .filter(F.col("object_key").like("%/%/%/%"))
        .groupBy(*READINESS_KEY)
        .agg(first_arrival_time("csv"), first_arrival_time("json"))
        .withColumn("ready_at", F.when(has_both_files, F.greatest("csv_at", "json_at")))
    )
    return write_to_change_log(arrivals_df, change_log, READINESS_KEY)


def track_arrivals(events_df: DataFrame, change_log: ChangeLog) -> DataStreamWriter:
    """Emit file and byte counts per file type over one-hour windows sliding every 15 minutes."""
    totals_df = (
        new_requests(events_df)
        .groupBy(F.window("sent_at", "1 hour", "15 minutes"), "file_type")
        .agg(F.count("*").alias("file_count"), F.sum("size").alias("total_bytes"))
        .select(
            F.col("window.start").alias("window_start"),
            "file_type",
            F.col("window.end").alias("window_end"),
            "file_count",
            "total_bytes",
        )
    )
    return write_to_change_log(totals_df, change_log, WINDOW_KEY)


def track_slots(events_df: DataFrame, change_log: ChangeLog) -> DataStreamWriter:
    """Emit each region's arrivals per tumbling window (slot), as input to :func:`compute_bursts`.

    The slot length equals the burst gap, so a slot never spans two bursts. Unlike session windows,
    slots need no watermark and spread a high-volume region across many tasks.
    """
    slots_df = (
        new_requests(events_df)
        .groupBy("region", F.window("sent_at", f"{BURST_GAP_SECONDS} seconds"))
        .agg(
            F.min("sent_at").alias("first_sent_at"),
            F.max("sent_at").alias("last_sent_at"),
            F.count_if(_is_file_type("csv")).alias("csv_files"),
            F.count_if(_is_file_type("json")).alias("json_files"),
            F.sum("size").alias("total_bytes"),
        )
        .withColumn("slot_start", F.col("window.start"))
        .drop("window")
    )
    return write_to_change_log(slots_df, change_log, _SLOT_KEY)


def compute_bursts(change_log: ChangeLog) -> DataFrame:
    """Sessionize each region's arrivals into bursts, splitting on gaps over ``BURST_GAP_SECONDS``.

    The window runs over a region's slots, so its size depends on the time range, not event volume.
    """
    region_window = Window.partitionBy("region").orderBy("slot_start")
    gap_micros = F.unix_micros("first_sent_at") - F.unix_micros(
        F.lag("last_sent_at").over(region_window)
    )
    return (
        change_log.latest(_SLOT_KEY)
        .withColumn("after_pause", gap_micros > BURST_GAP_SECONDS * 1_000_000)
        .withColumn("burst", F.count_if("after_pause").over(region_window))
        .groupBy("region", "burst")
        .agg(
            F.min("first_sent_at").alias("first_sent_at"),
            F.max("last_sent_at").alias("last_sent_at"),
            *[
                F.sum(name).alias(name)
                for name in ("csv_files", "json_files", "total_bytes")
            ],
        )
        .drop("burst")
    )


def _is_file_type(file_type: str) -> Column:
    return F.col("file_type") == file_type


def _aggregate_by_file(df: DataFrame) -> DataFrame:
    return df.groupBy(*_FILE_KEY).agg(
        F.sum("notifications").alias("notifications"),
        F.min("first_sent_at").alias("first_sent_at"),
        F.max("latest").alias("latest"),
        F.max("batch_id").alias("batch_id"),
    )
