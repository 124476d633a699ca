"""Access landed files by the object keys used in event notifications.

An object is either a file at its key or a folder at its key containing its parts or versions. Keys
are untrusted input, so any key that is not a plain relative path is hex-encoded and stored under
``escaped/`` to prevent path traversal outside the landing zone.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.operators.sizing import repartition_small_scan
from trendlake.session import run_concurrently, clone_session
from trendlake.sources.landing import (
    LandingZone,
    parse_landing_date,
    relative_file_path,
)
from trendlake.sources.text_files import find_files, write_text_files

_SEGMENT_PATTERN = r"[^/:\\\x00-\x1F._][^/:\\\x00-\x1F]*+"
_MAX_SEGMENT_BYTES = 240
_PLAIN_KEY_PATTERN = rf"\A(?!escaped/)(?!.*\.(csv|json)/){_SEGMENT_PATTERN}(/{_SEGMENT_PATTERN}){{0,15}}(?<=\.csv|\.json)\z"
_PART_FILE_PATTERN = r"(?<=\.csv|\.json)/[^/]+\z"


class ObjectStore:
    """A landing zone, addressed by ``object_key``."""

    def __init__(self, zone: LandingZone):
        self.zone = zone

    def find(self, keys: DataFrame) -> DataFrame:
        """Return the ``path`` and ``object_key`` of each existing file for the given keys."""
        files = find_files(
            keys.select(_key_to_path(F.col("object_key")).alias("place")),
            self.zone.root,
        )
        return files.withColumn("object_key", _path_to_key(F.col("path")))

    def keys(self) -> DataFrame:
        """List the ``object_key`` of every landed object."""
        root = self.zone.root
        root.make_folder()
        reader = clone_session(self.zone.spark, defaults=root.reading_defaults).read
        files = reader.load(root.path, "binaryFile", recursiveFileLookup=True)
        paths = files.select(relative_file_path(root).alias("path")).filter(
            "path NOT LIKE 'manifests/%'"
        )
        return paths.select(_path_to_key(F.col("path")).alias("object_key")).distinct()

    def read_records(self, files: DataFrame) -> DataFrame:
        """Read the given CSV files, setting each record's ``source`` to its object key."""
        return _with_source_key(self.zone.read_records(files, with_path=True))

    def read_documents(self, files: DataFrame) -> DataFrame:
        """Read the given category documents, setting each one's ``source`` to its object key."""
        documents = _with_source_key(self.zone.read_documents(files, with_path=True))
        return documents.withColumn(
            "ingestion_date", parse_landing_date(F.col("source"))
        )

    def restore(self, records: DataFrame, documents: DataFrame) -> None:
        """Restore rows from the two archive tables under their original object keys."""
        region, ingestion_date = (
            F.coalesce(F.nullif(name, F.lit("")), F.lit("unknown"))
            for name in ("region", "ingestion_date")
        )
        chart_key = F.format_string(
            "csv/%s/%s/%svideos.csv", region, ingestion_date, region
        )
        version_path = F.format_string(
            "%s/version%d.json", _key_to_path(F.col("object_key")), "doc_id"
        )
        documents = repartition_small_scan(documents)
        # Spark skips zero-byte files, so write a newline instead; it is still an invalid document.
        body = F.coalesce(F.nullif("body", F.lit("")), F.lit("\n"))
        run_concurrently(
            self.zone.spark,
            lambda: self.zone.write_records(
                records, F.concat(_key_to_path(chart_key), F.lit("/part"))
            ),
            lambda: write_text_files(documents, self.zone.root, version_path, body),
        )


def _with_source_key(df: DataFrame) -> DataFrame:
    return df.withColumn("source", _path_to_key(F.col("path"))).drop("path")


def _key_to_path(key: Column) -> Column:
    """Convert an object key to its path relative to the landing zone root."""
    hex_segments = F.regexp_replace(F.hex(key), "(.{200})(?=.)", "$1/")
    escaped_path = F.format_string("escaped/%s-key", hex_segments)
    is_valid_length = F.forall(
        F.split(key, "/"), lambda segment: F.octet_length(segment) <= _MAX_SEGMENT_BYTES
    )
    return F.when(is_valid_length & key.rlike(_PLAIN_KEY_PATTERN), key).otherwise(
        escaped_path
    )


def _path_to_key(path: Column) -> Column:
    """Convert a relative file path to the key of the object it belongs to."""
    hex_key = F.replace(
        F.regexp_extract(path, r"\Aescaped/(.*)-key/", 1), F.lit("/"), F.lit("")
    )
    plain_key = F.regexp_replace(path, _PART_FILE_PATTERN, "")
    return F.when(
        path.startswith("escaped/"), F.unhex(hex_key).cast("string")
    ).otherwise(plain_key)
