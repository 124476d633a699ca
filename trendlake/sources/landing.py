"""Landing zone: ``csv/{region}/{date}/``, ``json/{region}/{date}/`` and ``manifests/{date}/``."""

import functools
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from trendlake.functions import csv_text, parsing
from trendlake.operators.joins import lookup
from trendlake.operators.pieces import chunk_groups_locally
from trendlake.operators.sizing import repartition_small_scan, get_task_count
from trendlake.schemas import BINARY_FILE_SCHEMA, INPUT_SCHEMAS, LANDED_FIELDS
from trendlake.scratch import materialize
from trendlake.session import run_concurrently, clone_session
from trendlake.sources.file_stream import read_file_stream
from trendlake.sources.inputs import create_empty_input
from trendlake.sources.location import Location, escape_glob
from trendlake.sources.text_files import read_first_lines, write_text_files

# Landed CSV escapes quotes by doubling them and may contain newlines in quoted fields. Allocating
# the parser's default buffer takes longer than reading a small file. lineSep is set explicitly
# because auto-detecting CRLF line endings would also convert CRLF to LF inside quoted fields.
_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "inputBufferSize": "32768",
}

FILE_METADATA_SCHEMA = "path string, length bigint, modificationTime timestamp"

# Multiline CSV files are not splittable on read, so cap the number of records written to each.
RECORDS_PER_FILE = 20_000

_PROBES_PER_TASK = 2000
_RECORD_SCHEMA = INPUT_SCHEMAS["landed_videos"]
_SAFE_FOLDER_NAME_PATTERN = r"\A[A-Za-z0-9][A-Za-z0-9-]{0,63}\z"


class LandingZone:
    """Reads and writes the landed chart files and category documents under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root)

    def files(self, kind: str) -> DataFrame:
        """List the relative path, size and modification time of each ``csv`` or ``json`` file."""
        if not (self.root / kind).exists():
            return self.spark.createDataFrame([], FILE_METADATA_SCHEMA).limit(0)
        return self._described(
            self._load(self._reading.read.format("binaryFile"), kind, None)
        )

    def stream_files(self, kind: str) -> DataFrame:
        """Stream the same metadata as ``files``, emitting each newly landed file once.

        JSON documents include their ``content``, so a micro-batch need not list them again.
        """
        folder = self.root / kind
        folder.make_folder()
        options = _recursive_glob_options(kind)
        files = read_file_stream(
            self.spark, folder.path, "binaryFile", BINARY_FILE_SCHEMA, **options
        )
        return (
            self._described(files, "content")
            if kind == "json"
            else self._described(files)
        )

    def read_records(
        self, files: DataFrame | None = None, with_path: bool = False
    ) -> DataFrame:
        """Read the given CSV files (default: all) as strings, matching columns by name.

        Spark maps CSV columns by position, so each file's header is probed first. Records from
        files with a different column order are then realigned within the same scan.
        """
        paths = self._paths("csv", files)
        drop_columns = [] if with_path else ["path"]
        if paths == []:
            return _create_empty_landed_df(self.spark, "landed_videos").drop(
                *drop_columns
            )
        if paths and len(paths) > _PROBES_PER_TASK:
            files = files.repartition(
                get_task_count(self.spark, len(paths), _PROBES_PER_TASK)
            )
        layouts = self._unusual_layouts(self.files("csv") if files is None else files)
        [max_position] = layouts.agg(F.max(F.array_max("positions"))).first()
        reader = self._reading.read.format("csv").options(**_CSV_OPTIONS)
        if max_position is None:
            records = self._load(reader.schema(_RECORD_SCHEMA), "csv", paths)
            return records.withColumn("path", relative_file_path(self.root)).drop(
                *drop_columns
            )

        cell_columns = [
            f"cell_{i}" for i in range(max(max_position + 1, len(LANDED_FIELDS)))
        ]
        positional_reader = reader.schema(
            ", ".join(f"{name} string" for name in cell_columns)
        )
        is_blank_line = F.equal_null(cell_columns[0], F.lit("\r")) & F.isnull(
            cell_columns[1]
        )
        records = (
            self._load(positional_reader, "csv", paths)
            .filter(~is_blank_line)
            .select(
                relative_file_path(self.root).alias("path"),
                F.array(cell_columns).alias("cells"),
            )
        )
        aligned_columns = [
            _cell_for_field(i).alias(name) for i, name in enumerate(LANDED_FIELDS)
        ]
        return (
            lookup(records, layouts, ["path"])
            .select(*aligned_columns, "path")
            .drop(*drop_columns)
        )

    def read_documents(
        self, files: DataFrame | None = None, with_path: bool = False
    ) -> DataFrame:
        """Read the given category documents (default: all), parsing each date from its path."""
        if files is not None and "content" in files.columns:
            documents = files.withColumnRenamed("content", "body")
        elif (paths := self._paths("json", files)) == []:
            documents = _create_empty_landed_df(self.spark, "landed_categories")
        else:
            documents = self._load(
                self._reading.read.format("binaryFile"), "json", paths
            ).select(
                relative_file_path(self.root).alias("path"),
                F.col("content").alias("body"),
            )
        ingestion_date = parse_landing_date(F.col("path")).alias("ingestion_date")
        return documents.select(
            ingestion_date,
            F.col("body").cast("string"),
            *(["path"] if with_path else []),
        )

    def restore(self, records: DataFrame, documents: DataFrame) -> None:
        """Rebuild the landing zone from its two archive tables so that jobs can be rerun."""
        run_concurrently(
            self.spark,
            lambda: self.restore_records(records),
            lambda: self.restore_documents(documents),
        )

    def restore_records(self, records: DataFrame, label: str = "restored") -> None:
        """Write archived ``landed_videos`` rows back to CSV, splitting large daily partitions."""
        region = _safe_folder_name(F.col("region"))
        ingestion_date = _safe_folder_name(F.col("ingestion_date"))
        path_prefix = F.concat_ws("/", F.lit("csv"), region, ingestion_date, region)
        self.write_records(records, F.concat(path_prefix, F.lit(f"videos-{label}-")))

    def write_records(self, records: DataFrame, path_prefix: Column) -> None:
        """Write records to numbered CSV files whose paths start with each record's ``path_prefix``.

        File numbers depend on the input partitioning, so each prefix should be written only once.
        """
        write_text_files(
            chunk_groups_locally(
                records.withColumn("stem", path_prefix), ["stem"], RECORDS_PER_FILE
            ),
            self.root,
            path=F.concat("stem", "piece", F.lit(".csv")),
            text=csv_text.format_record(
                *[csv_text.quoted(F.col(name)) for name in LANDED_FIELDS]
            ),
            header=",".join(LANDED_FIELDS) + "\n",
        )

    def restore_documents(self, documents: DataFrame) -> None:
        """Write archived ``landed_categories`` rows back as files, one per version."""
        region = _safe_folder_name(F.get(F.split("object_key", "/"), 1))
        path = document_path(region, F.col("ingestion_date"), F.col("doc_id"))
        write_text_files(
            repartition_small_scan(documents), self.root, path, F.col("body")
        )

    @functools.cached_property
    def _reading(self) -> SparkSession:
        return clone_session(self.spark, defaults=self.root.reading_defaults)

    def _described(self, files: DataFrame, *extra_columns: str) -> DataFrame:
        path = relative_file_path(self.root).alias("path")
        return files.select(path, "length", "modificationTime", *extra_columns)

    def _paths(self, kind: str, files: DataFrame | None) -> list[str] | None:
        """Return the paths to read, or None to read all files.

        The paths are collected to the driver, which holds such a list to plan any scan anyway.
        """
        if files is None:
            return None if (self.root / kind).exists() else []
        relative_paths = files.select("path").toArrow()["path"].to_pylist()
        return [escape_glob(f"{self.root.path}/{path}") for path in relative_paths]

    def _unusual_layouts(self, files: DataFrame) -> DataFrame:
        """Return column positions (-1 if missing) for files with a nonstandard header or CRLF.

        With CRLF line endings, the parser leaves a trailing CR in the cell at index ``line_end``.
        """
        expected_columns = F.lit(LANDED_FIELDS)
        header = F.col("names")
        layouts = (
            read_first_lines(files, self.root)
            .withColumn(
                "names", csv_text.fields(csv_text.extract_first_record("first_line"))
            )
            .withColumn(
                "line_end",
                F.when(F.col("first_line").endswith("\r\n"), F.size(header) - 1),
            )
            .filter(
                (F.slice(header, 1, len(LANDED_FIELDS)) != expected_columns)
                | F.isnotnull("line_end")
            )
            .select(
                "path",
                column_positions(expected_columns, header).alias("positions"),
                "line_end",
            )
        )
        return materialize(layouts, "layouts", self.spark)

    def _load(
        self, reader: DataFrameReader, kind: str, paths: list[str] | None
    ) -> DataFrame:
        return reader.load(
            paths or (self.root / kind).path, **_recursive_glob_options(kind)
        )


def with_source(df: DataFrame) -> DataFrame:
    """Add a null ``source`` column to landed records or documents if it is missing."""
    null_source = F.lit(None).cast("string")
    return df if "source" in df.columns else df.withColumn("source", null_source)


def parse_landing_date(path: Column) -> Column:
    """The date in a path like ``json/US/2024-03-12/US_category_id.json``."""
    return F.get(F.split(path, "/"), 2).try_cast("date")


def column_positions(column_names: Column, header: Column) -> Column:
    """Return the zero-based index in ``header`` of each of ``column_names``, or -1 if missing."""
    return F.transform(
        column_names, lambda name: F.array_position(header, name).cast("int") - 1
    )


def document_path(region: Column, ingestion_date: Column, version: Column) -> Column:
    """Build the landing zone path for one version of a region's category document."""
    template = "json/%s/%s/%s_category_id-%d.json"
    return F.format_string(
        template, region, ingestion_date.cast("string"), region, version
    )


def _recursive_glob_options(extension: str) -> dict[str, str]:
    return {"recursiveFileLookup": "true", "pathGlobFilter": f"*.{extension}"}


def _create_empty_landed_df(spark: SparkSession, table: str) -> DataFrame:
    return create_empty_input(spark, table).withColumn("path", F.lit(""))


def _cell_for_field(field_index: int) -> Column:
    """Return the cell value for a schema field, stripping the CR left by a CRLF line ending."""
    position = F.coalesce(F.get("positions", field_index), F.lit(field_index))
    cell = F.get("cells", position)
    stripped_cell = F.nullif(F.regexp_replace(cell, r"\r\z", ""), F.lit(""))
    return F.when(position == F.col("line_end"), stripped_cell).otherwise(cell)


def relative_file_path(folder: Location) -> Column:
    """Return the path of the current input file, relative to ``folder``."""
    depth = urlsplit(folder.arrow_uri).path.count("/")
    prefix_pattern = rf"^[^/]*(?://[^/]*)?(?:/[^/]+){{{depth}}}/"
    return parsing.url_decode_path(
        F.regexp_replace("_metadata.file_path", prefix_pattern, "")
    )


def _safe_folder_name(value: Column) -> Column:
    """Return ``value`` if it is a safe folder name, otherwise ``unknown``.

    Only the path is affected; the record keeps its original value.
    """
    return F.when(value.rlike(_SAFE_FOLDER_NAME_PATTERN), value).otherwise("unknown")
