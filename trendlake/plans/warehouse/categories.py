"""Flatten raw category documents into the regional dimension table and its global rollup."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.functions import parsing
from trendlake.operators.joins import union_all
from trendlake.operators.top import keep_first
from trendlake.plans.warehouse.clean import with_processed_at
from trendlake.plans.warehouse.lake import Lake
from trendlake.schemas import CATEGORY_KEY
from trendlake.scratch import materialize
from trendlake.sources.landing import with_source

log = logging.getLogger(__name__)

MAPPING_COLUMNS = [*CATEGORY_KEY, "category_title", "is_assignable"]
PREVIEW_ROWS = 20

_LINEAGE_COLUMNS = {"ingestion_date": "_landed_on", "source": "_source"}
_VERSION_COLUMNS = [*MAPPING_COLUMNS, *_LINEAGE_COLUMNS.values()]
_DOCUMENT_SCHEMA = """
    region: string,
    categories: array<struct<category_id: int, category_title: string, assignable: boolean>>"""


def explode_categories(documents_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per category with its document's region, skipping malformed documents."""
    parsed_document = parsing.parse_json_document(F.col("body"), _DOCUMENT_SCHEMA)
    # Unpack with a generator so that Spark does not re-parse the JSON for each extracted field.
    return (
        documents_df.select(
            "ingestion_date", *extra_cols, F.inline(F.array(parsed_document))
        )
        .select("ingestion_date", *extra_cols, "region", F.inline("categories"))
        .withColumnRenamed("assignable", "is_assignable")
    )


def get_latest_mapping(documents_df: DataFrame) -> DataFrame:
    """Return the latest version of each region's categories, even if later documents omit them.

    ``_landed_on`` and ``_source`` record each row's lineage so later merges can compare versions.
    """
    log.info("Raw JSON schema: struct<%s>", " ".join(_DOCUMENT_SCHEMA.split()))
    categories_df = explode_categories(with_source(documents_df), "source")
    return _get_latest_versions(
        categories_df.withColumnsRenamed(_LINEAGE_COLUMNS).select(*_VERSION_COLUMNS)
    )


def build_global_categories(mapping_df: DataFrame) -> DataFrame:
    """Return one row per category ID and title, with its regions and whether any can assign it."""
    return (
        mapping_df.groupBy("category_id", "category_title")
        .agg(
            F.sort_array(F.collect_set("region")).alias("available_regions"),
            F.bool_or("is_assignable").alias("is_assignable"),
        )
        .withColumn("region_count", F.size("available_regions"))
    )


def write_mapping(documents_df: DataFrame, lake: Lake) -> int:
    """Overwrite ``category_mapping`` and log its row count and a preview."""
    table = lake["category_mapping"]
    row_count = table.overwrite(with_processed_at(get_latest_mapping(documents_df)))
    _log_preview(table.read(), row_count)
    return row_count


def write_global_categories(mapping_df: DataFrame, lake: Lake) -> int:
    """Overwrite ``global_categories``."""
    return lake["global_categories"].overwrite(
        with_processed_at(build_global_categories(mapping_df))
    )


def run_category_job(documents_df: DataFrame, lake: Lake) -> dict[str, int]:
    """Merge documents into both category tables, idempotently and regardless of arrival order.

    Only regions with new or updated rows are rewritten, and the rollup only if it has changed.
    """
    mapping_table = lake["category_mapping"]
    global_table = lake["global_categories"]
    mapping_table.recover()
    if mapping_table.exists():
        incoming_df = get_latest_mapping(documents_df).withColumn("is_new", F.lit(True))
        updates_df = _get_latest_versions(
            union_all(mapping_table.read(), incoming_df), "is_new"
        ).filter("is_new")
        mapping_table.upsert(
            materialize(
                with_processed_at(updates_df.select(*_VERSION_COLUMNS)), "categories"
            ),
            CATEGORY_KEY,
        )
        row_count = mapping_table.read().count()
        _log_preview(mapping_table.read(), row_count)
    else:
        row_count = write_mapping(documents_df, lake)
    if global_table.exists() and _matches_stored(
        global_table.read(), build_global_categories(mapping_table.read())
    ):
        return {
            "categories": row_count,
            "global_categories": global_table.read().count(),
        }
    return {
        "categories": row_count,
        "global_categories": write_global_categories(mapping_table.read(), lake),
    }


def _get_latest_versions(versions_df: DataFrame, *tiebreakers: str) -> DataFrame:
    order_by = [
        F.desc_nulls_last("_landed_on"),
        F.asc_nulls_last("category_title"),
        F.desc_nulls_last("is_assignable"),
        F.asc_nulls_last("_source"),
        *tiebreakers,
    ]
    return keep_first(versions_df, CATEGORY_KEY, order_by)


def _matches_stored(stored_df: DataFrame, new_df: DataFrame) -> bool:
    """Check that both inputs have the same rows, ignoring timestamps. Assumes distinct rows."""
    return (
        union_all(stored_df, new_df)
        .groupBy(*new_df.columns)
        .count()
        .filter("count != 2")
        .isEmpty()
    )


def _log_preview(mapping_df: DataFrame, row_count: int) -> None:
    preview_rows = (
        mapping_df.select(*MAPPING_COLUMNS).orderBy(*CATEGORY_KEY).take(PREVIEW_ROWS)
    )
    log.info(
        "Mapped %d categories:\n%s",
        row_count,
        "\n".join(str(tuple(row)) for row in preview_rows),
    )
