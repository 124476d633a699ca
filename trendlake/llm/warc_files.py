"""Read and write records in WARC files (ISO 28500).

Tasks stream files through PyArrow one record at a time, so memory use is independent of file size.
"""

import base64
import gzip
import hashlib
import itertools
import posixpath
import re
import uuid
from collections.abc import Iterator
from io import BufferedReader

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trendlake.llm.batches import CHUNK_BYTES, Batches, map_batches
from trendlake.sources.location import Location

TARGET_FILE_BYTES = 128 << 20

_RECORDS_SCHEMA = """
    record_id string, record_type string, target_uri string, date string,
    concurrent_to array<string>, refers_to string, declared_digest string, http_head string,
    payload_bytes long, payload_digest string, payload binary, damage string,
    place struct<file: string, number: long>"""

# Maps each column that is copied from a WARC header to that header's name.
_HEADER_BY_COLUMN = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "refers_to": "warc-refers-to",
    "declared_digest": "warc-payload-digest",
}
_HTTP_HEAD_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_CHUNKED_ENCODING_PATTERN = re.compile(r"\ntransfer-encoding:.*chunked", re.IGNORECASE)
_CHUNK_SIZE_PATTERN = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]{1,12})[ \t]*(?:;.*)?\r?\n")
_BYTES_PER_RECORD = 1000


class CorruptArchiveError(ValueError):
    """Raised when an archive cannot be read completely."""


def write_records(
    record_groups: DataFrame, output_dir: str, file_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Write each row's ``records``, an array of serialized records, to a new ``output_dir``.

    Each record is a separate gzip member, and all records of a row go to the same file. Files are
    written under a temporary name and renamed once complete. Row order must be deterministic so
    that a retried task produces the same files.
    """
    target = Location(record_groups.sparkSession, output_dir)
    if target.names():
        raise FileExistsError(f"{output_dir} already holds files")
    target.make_folder()
    uri = target.arrow_uri

    def write_partition(batches: Batches) -> Batches:
        file_system, base_path = FileSystem.from_uri(uri)
        rows = (row.as_py() for batch in batches for row in batch["records"])
        for file_index, first_row in enumerate(rows):
            temp_path = posixpath.join(base_path, f".{uuid.uuid4().hex}.tmp")
            with file_system.open_output_stream(
                temp_path, buffer_size=1 << 20
            ) as stream:
                for records in itertools.chain([first_row], rows):
                    stream.writelines(
                        gzip.compress(record, 1, mtime=0) for record in records
                    )
                    if stream.tell() >= file_bytes:
                        break
            file_name = (
                f"part-{TaskContext.get().partitionId():05}-{file_index:05}.warc.gz"
            )
            file_system.move(temp_path, posixpath.join(base_path, file_name))
        return iter(())

    write_result = map_batches(
        record_groups.select("records"), write_partition, "path string"
    )
    write_result.write.format("noop").mode("append").save()


def read_records(
    spark: SparkSession,
    input_dir: str,
    include_payloads: bool = True,
    strict: bool = True,
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under ``input_dir`` into one row per record.

    The block of an HTTP record is split into ``http_head`` and ``payload``, and chunked transfer
    encoding is decoded. ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) are computed, not
    copied from headers. If ``include_payloads`` is false, only metadata records keep their payload.
    ``place`` holds the record's ``file`` and its ``number`` in that file, which ``fetch_payloads``
    uses to locate it.

    A corrupt file raises an error that names the file. If ``strict`` is false, it instead yields
    the records read so far, plus one row with only ``damage`` set to the error message.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(_RECORDS_SCHEMA))

    def read_partition(batches: Batches) -> Batches:
        rows, buffered_bytes = [], 0
        for uri in (uri for batch in batches for uri in batch["uri"].to_pylist()):
            try:
                for record_index, (headers, block) in enumerate(_iter_records(uri)):
                    location = {"file": uri, "number": record_index}
                    rows.append(
                        _record_to_row(headers, block, include_payloads)
                        | {"place": location}
                    )
                    buffered_bytes += len(block) + _BYTES_PER_RECORD
                    if buffered_bytes >= CHUNK_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_bytes = [], 0
            except CorruptArchiveError as error:
                if strict:
                    raise
                rows.append({"damage": str(error)})
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    files = spark.read.format("binaryFile").load(
        input_dir, pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    uri = F.regexp_replace("_metadata.file_path", "^s3[an]:", "s3:")
    return files.select(uri.alias("uri")).mapInArrow(read_partition, _RECORDS_SCHEMA)


def fetch_payloads(df: DataFrame, location: Column) -> DataFrame:
    """Add the ``payload`` of the record at each row's ``location``, or null for a null location.

    Rows are repartitioned by file and each file is re-read once, so payloads are never shuffled.
    """

    def fetch_partition(batches: Batches) -> Batches:
        cursor = _ArchiveCursor()
        for batch in batches:
            payloads, buffered_bytes = [], 0
            for end, record_location in enumerate(batch["_place"].to_pylist(), 1):
                payloads.append(
                    cursor.payload_at(**record_location) if record_location else None
                )
                buffered_bytes += len(payloads[-1] or b"")
                if buffered_bytes >= CHUNK_BYTES or end == len(batch):
                    batch_slice = batch[end - len(payloads) : end].drop_columns(
                        "_place"
                    )
                    yield batch_slice.append_column(
                        "payload", pa.array(payloads, pa.binary())
                    )
                    payloads, buffered_bytes = [], 0

    partitioned_df = df.withColumn("_place", location).repartition("_place.file")
    sorted_df = partitioned_df.sortWithinPartitions("_place.file", "_place.number")
    return map_batches(
        sorted_df, fetch_partition, StructType(list(df.schema)).add("payload", "binary")
    )


class _ArchiveCursor:
    """Forward-only cursor over archive records that reads one file at a time."""

    file = None

    def payload_at(self, file: str, number: int) -> bytes:
        if file != self.file:
            self.file, self.records, self.number = (
                file,
                enumerate(_iter_records(file)),
                -1,
            )
        while self.number < number:
            self.number, self.record = next(self.records, (number, None))
        if self.record is None:
            raise CorruptArchiveError(
                f"The archive {file} has lost records since it was first read"
            )
        headers, block = self.record
        return _split_http_block(dict(headers), block)[1]


def _iter_records(uri: str) -> Iterator[tuple[list[tuple[str, str]], bytes]]:
    """Yield the headers and content block of each record in a file."""
    file_system, path = FileSystem.from_uri(uri)
    with file_system.open_input_stream(path) as source:
        stream = BufferedReader(source, 1 << 20)
        try:
            for line in stream:
                if line.startswith(b"WARC/"):
                    headers = _read_headers(stream)
                    length = int(dict(headers).get("content-length", ""))
                    if len(block := stream.read(max(length, 0))) != length:
                        raise ValueError("a block is cut short")
                    yield headers, block
                elif line.strip():
                    raise ValueError("there is data between two records")
        except (OSError, ValueError) as error:
            raise CorruptArchiveError(
                f"Cannot read the archive {uri}: {error}"
            ) from error


def _read_headers(stream: BufferedReader) -> list[tuple[str, str]]:
    """Read headers as (lowercase name, value) pairs.

    Names may repeat, and an indented line continues the previous header.
    """
    headers = []
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if line[0] in " \t" and headers:
            name, value = headers.pop()
            value = f"{value} {line.lstrip()}"
        else:
            name, _, value = line.partition(":")
        headers.append((name.lower(), value.strip(" \t")))
    return headers


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked HTTP body. A truncated or already decoded body is returned unchanged."""
    chunks, end = [], 0
    while size_match := _CHUNK_SIZE_PATTERN.match(body, end):
        if not (length := int(size_match[1], 16)):
            return b"".join(chunks)
        end = size_match.end() + length
        chunks.append(body[size_match.end() : end])
    return body


def _split_http_block(
    header_map: dict[str, str], block: bytes
) -> tuple[str | None, bytes]:
    """Split a block into its HTTP head and payload. The head is None for non-HTTP content types."""
    head, payload = None, block
    if header_map.get("content-type", "").startswith("application/http"):
        separator = _HTTP_HEAD_END_PATTERN.search(block)
        head = block[: separator.start() if separator else None].decode(
            errors="replace"
        )
        payload = block[separator.end() :] if separator else b""
        if _CHUNKED_ENCODING_PATTERN.search(head):
            payload = _decode_chunked_body(payload)
    return head, payload


def _record_to_row(
    headers: list[tuple[str, str]], block: bytes, include_payload: bool
) -> dict:
    header_map = dict(headers)
    head, payload = _split_http_block(header_map, block)
    return {
        column: header_map.get(name) for column, name in _HEADER_BY_COLUMN.items()
    } | {
        "concurrent_to": [
            value for name, value in headers if name == "warc-concurrent-to"
        ],
        "http_head": head,
        "payload_bytes": len(payload),
        "payload_digest": base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "payload": (
            payload
            if include_payload or header_map.get("warc-type") == "metadata"
            else None
        ),
    }
