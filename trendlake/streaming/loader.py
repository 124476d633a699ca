"""Load files announced by notifications, and reconcile landed files against those notifications."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from trendlake.operators.joins import union_all
from trendlake.plans.warehouse.categories import run_category_job
from trendlake.plans.warehouse.deliveries import merge_records
from trendlake.plans.warehouse.lake import Lake
from trendlake.scratch import materialize
from trendlake.session import run_concurrently
from trendlake.sources.objects import ObjectStore
from trendlake.streaming.events import new_requests
from trendlake.streaming.records import read_category_dimension, upserted_table
from trendlake.streaming.sinks import ChangeLog, foreach_batch

log = logging.getLogger(__name__)


def load_announced_files(
    events_df: DataFrame, store: ObjectStore, lake: Lake, load_log: ChangeLog
) -> DataStreamWriter:
    """Run the cleaning and category jobs on only the files announced in each batch.

    ``load_log`` records each announced object key and whether it was found. Both jobs merge into
    their targets, so repeated notifications and replayed batches create no duplicate rows.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        keys_df = batch_df.groupBy("object_key", "file_type").agg(
            F.count("*").alias("notifications")
        )
        keys_df = materialize(keys_df, "announced", lake.spark)
        files_df = materialize(store.find(keys_df).join(keys_df, "object_key"), "files")
        csv_files_df = files_df.filter("file_type = 'csv'")
        json_files_df = files_df.filter("file_type = 'json'")
        run_concurrently(
            lake.spark,
            lambda: merge_records(
                store.read_records(csv_files_df), lake["trending_videos"]
            ),
            lambda: run_category_job(store.read_documents(json_files_df), lake),
        )
        loaded_keys_df = files_df.select(
            "object_key", F.lit(True).alias("is_loaded")
        ).distinct()
        logged_df = load_log.write(
            keys_df.join(loaded_keys_df, "object_key", "left"), batch_id
        )
        if missing_count := logged_df.filter("is_loaded IS NULL").count():
            log.warning(
                "%d announced files are missing; %s lists them",
                missing_count,
                load_log.path,
            )

    return foreach_batch(new_requests(events_df), process_batch)


def get_file_statuses(store: ObjectStore, lake: Lake, load_log: ChangeLog) -> DataFrame:
    """Return the load status and stored row totals for each landed or announced object key."""
    facts_df = upserted_table(lake.spark, lake["trending_videos"].location.path).read()
    stored_df = union_all(
        facts_df.select(F.col("_delivered.source").alias("object_key"), "views"),
        read_category_dimension(lake).select(F.col("_source").alias("object_key")),
    )
    combined_df = union_all(
        load_log.read(), store.keys(), stored_df.withColumn("is_stored", F.lit(True))
    )
    status = (
        F.when(F.bool_or("is_loaded"), "loaded")
        .when(F.count("notifications") > 0, "missing")
        .otherwise("unannounced")
    )
    return (
        combined_df.filter("object_key IS NOT NULL")
        .groupBy("object_key")
        .agg(
            status.alias("status"),
            F.zeroifnull(F.sum("notifications")).alias("notifications"),
            F.count("is_stored").alias("stored_rows"),
            F.sum("views").alias("total_views"),
        )
    )
