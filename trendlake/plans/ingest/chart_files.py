"""Validate staged chart CSV files and write the valid ones to the landing zone.

A bulk load can be far larger than all other files combined, so no file is parsed or written as a
whole. Each file is split into parts at record boundaries, and the parts are distributed across
the cluster. Writing each part as a separate file also preserves parallelism for downstream jobs,
because multiline CSV is not splittable on read.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.functions import csv_text
from trendlake.operators.joins import lookup
from trendlake.plans.ingest.staging import FILE_COLUMNS, filter_regional_files
from trendlake.schemas import CHART_FIELDS, LANDED_FIELDS, REQUIRED_FIELDS
from trendlake.scratch import materialize
from trendlake.sources.landing import RECORDS_PER_FILE, LandingZone, column_positions
from trendlake.sources.text_files import write_text_files

_PART_PATH_TEMPLATE = "csv/%s/%s/%svideos-%d-%d.csv"


def parse(staged_df: DataFrame, records_per_part: int = RECORDS_PER_FILE) -> DataFrame:
    """Parse and materialize one row per file ``part``, with header ``names`` and ``records``."""
    blocks_df = (
        filter_regional_files(staged_df, "csv")
        .select(*FILE_COLUMNS, _decoded_content().alias("text"))
        .withColumn("header", csv_text.extract_first_record("text"))
        .select(
            *FILE_COLUMNS,
            "header",
            F.posexplode_outer(
                csv_text.split_into_blocks("text", records_per_part)
            ).alias("part", "block"),
        )
        .fillna({"part": 0, "block": ""})
        .repartition("file_id", "part")
    )
    first_data_line = F.when(F.col("part") == 0, 2).otherwise(1)
    data_lines = F.slice("lines", first_data_line, F.size("lines"))
    parts_df = blocks_df.withColumn("lines", csv_text.records("block")).select(
        *FILE_COLUMNS,
        "part",
        csv_text.fields(F.col("header")).alias("names"),
        F.transform(data_lines, csv_text.fields).alias("records"),
    )
    field_counts = F.transform("records", F.size)
    part_stats = {"row_count": F.size("records"), "widest": F.array_max(field_counts)}
    return materialize(parts_df.withColumns(part_stats), "chart-parts")


def verdicts(parts_df: DataFrame) -> DataFrame:
    """Return each file's ``row_count`` and its validation ``error``, if any."""
    files_df = parts_df.groupBy(*FILE_COLUMNS, "names").agg(
        F.sum("row_count").alias("row_count"), F.max("widest").alias("widest")
    )
    missing_cols = F.array_except(F.lit(REQUIRED_FIELDS), "names")
    column_count = F.size("names")
    missing_cols_msg = F.format_string(
        "missing required columns: %s", F.array_join(missing_cols, ", ")
    )
    extra_fields_msg = F.format_string(
        "a record has %d fields, the header %d", "widest", column_count
    )
    error = F.when(F.size(missing_cols) > 0, missing_cols_msg).when(
        F.col("widest") > column_count, extra_fields_msg
    )
    return files_df.select(
        *FILE_COLUMNS,
        F.lit("csv").alias("file_type"),
        "row_count",
        error.alias("error"),
    )


def accepted(parts_df: DataFrame, validation_results: DataFrame) -> DataFrame:
    """Keep the parts of files that passed validation, and add the chart fields' ``positions``."""
    valid_file_ids = validation_results.filter("error IS NULL").select("file_id")
    return lookup(parts_df, valid_file_ids, ["file_id"], "left_semi").withColumn(
        "positions", column_positions(F.lit(CHART_FIELDS), F.col("names"))
    )


def land(accepted_parts: DataFrame, zone: LandingZone) -> None:
    """Write each part as a CSV file under ``csv/{region}/{date}/``.

    The landing schema's columns come first, in schema order, followed by any extra source columns.
    """
    schema_cols = F.lit(LANDED_FIELDS)
    ingestion_date = F.col("ingestion_date").cast("string")
    extra_cols = F.array_except("names", schema_cols)

    def format_line(*field_arrays: Column) -> Column:
        return csv_text.format_record(
            F.transform(F.concat(*field_arrays), csv_text.quoted)
        )

    def format_data_line(record: Column) -> Column:
        def get_fields(positions_col: str) -> Column:
            return F.transform(positions_col, lambda position: F.get(record, position))

        return format_line(
            get_fields("positions"),
            F.array("region", ingestion_date),
            get_fields("extra_positions"),
        )

    body = F.array_join(F.transform("records", format_data_line), "")
    write_text_files(
        accepted_parts.withColumn(
            "extra_positions", column_positions(extra_cols, F.col("names"))
        ),
        zone.root,
        path=F.format_string(
            _PART_PATH_TEMPLATE, "region", ingestion_date, "region", "file_id", "part"
        ),
        text=F.concat(format_line(schema_cols, extra_cols), body),
    )


def explode_records(accepted_parts: DataFrame) -> DataFrame:
    """Return one row per record, with its source file metadata and one column per chart field.

    Empty and missing fields become null.
    """
    metadata_cols = ["file_id", "region", "ingestion_date"]
    chart_cols = [
        F.nullif(F.get("record", F.get("positions", i)), F.lit("")).alias(name)
        for i, name in enumerate(CHART_FIELDS)
    ]
    records_df = accepted_parts.select(
        *metadata_cols, "positions", F.explode("records").alias("record")
    )
    return records_df.select(*metadata_cols, *chart_cols)


def audit_headers(staged_df: DataFrame) -> DataFrame:
    """Compare the header of every ``.csv`` file, regardless of name, with the expected schema."""
    actual = F.col("names")
    expected = F.lit(CHART_FIELDS)
    required = F.lit(REQUIRED_FIELDS)

    def format_difference(left: Column, right: Column) -> Column:
        return F.array_join(F.sort_array(F.array_except(left, right)), ",")

    is_reordered = F.array_intersect(actual, expected) != F.array_intersect(
        expected, actual
    )
    return (
        staged_df.filter(F.col("file_name").endswith(".csv"))
        .select(
            "file_id", csv_text.extract_first_record(_decoded_content()).alias("header")
        )
        .withColumn("names", csv_text.fields(F.col("header")))
        .select(
            "file_id",
            F.size(actual).alias("column_count"),
            format_difference(required, actual).alias("missing_required"),
            format_difference(F.array_except(expected, required), actual).alias(
                "missing_optional"
            ),
            format_difference(actual, expected).alias("unexpected"),
            is_reordered.alias("reordered"),
        )
    )


def _decoded_content() -> Column:
    """Decode ``content`` as UTF-8, replacing invalid bytes with U+FFFD.

    A byte-order mark (BOM) is not stripped, so it corrupts the first column name.
    """
    return F.make_valid_utf8(F.col("content").cast("string"))
