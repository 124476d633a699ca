"""Executor-side file I/O for operations that Spark's built-in data sources do not support.

The landing zone uses directories like ``csv/US/2024-03-12/``, while Spark only writes ``key=value``
directories. Spark also cannot read just a file's header or look up paths stored in a column. The
functions that run on executors are nested and self-contained, so executors need PyArrow but not
this package.
"""

import posixpath
import uuid
from collections.abc import Iterator
from io import BufferedReader
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame

from trendlake.sources.location import Location

Batches = Iterator[pa.RecordBatch]


def write_text_files(
    rows: DataFrame, root: Location, path: Column, text: Column, header: str = ""
) -> None:
    """Write each row's ``text`` to its ``path`` under ``root``, starting each file with ``header``.

    The rows of a file must be contiguous within a single partition. Each file is streamed to a
    hidden temporary path and then moved into place, so readers never see a partial file and task
    retries are idempotent.
    """
    root_uri = root.arrow_uri
    header_bytes = header.encode()

    def iter_chunks(batches: Batches) -> Iterator[tuple[str, bytes]]:
        for batch in batches:
            path_runs = pc.run_end_encode(batch["path"])
            start = 0
            for name, end in zip(
                path_runs.values.to_pylist(),
                path_runs.run_ends.to_pylist(),
                strict=True,
            ):
                yield name, b"".join(
                    batch["text"][start:end].to_numpy(zero_copy_only=False)
                )
                start = end

    def write_partition(batches: Batches) -> Batches:
        file_system, base_path = FileSystem.from_uri(root_uri)
        for name, chunks in groupby(iter_chunks(batches), key=lambda item: item[0]):
            target_path = posixpath.join(base_path, name)
            temp_path = posixpath.join(
                posixpath.dirname(target_path), f".{uuid.uuid4().hex}.tmp"
            )
            file_system.create_dir(posixpath.dirname(target_path))
            with file_system.open_output_stream(temp_path) as stream:
                stream.write(header_bytes)
                for _, chunk in chunks:
                    stream.write(chunk)
            file_system.move(temp_path, target_path)
        return iter(())

    content_df = rows.select(path.alias("path"), text.cast("binary").alias("text"))
    content_df.mapInArrow(write_partition, "path string").write.format("noop").mode(
        "append"
    ).save()


def read_first_lines(files_df: DataFrame, root: Location) -> DataFrame:
    """Return each ``path`` under ``root`` with its ``first_line``, without reading the rest."""
    root_uri = root.arrow_uri

    def read_lines(batches: Batches) -> Batches:
        file_system, base_path = FileSystem.from_uri(root_uri)
        for batch in batches:
            lines = []
            for path in batch["path"].to_pylist():
                with file_system.open_input_stream(
                    posixpath.join(base_path, path)
                ) as stream:
                    lines.append(
                        BufferedReader(stream).readline().decode("utf-8-sig", "replace")
                    )
            yield batch.append_column("first_line", pa.array(lines, pa.string()))

    return files_df.select("path").mapInArrow(
        read_lines, "path string, first_line string"
    )


def find_files(locations_df: DataFrame, root: Location) -> DataFrame:
    """List the ``path`` of each file at, or directly inside, each ``place`` under ``root``."""
    root_uri = root.arrow_uri

    def list_files(batches: Batches) -> Batches:
        file_system, base_path = FileSystem.from_uri(root_uri)
        for batch in batches:
            entries = file_system.get_file_info(
                [f"{base_path}/{name}" for name in batch[0].to_pylist()]
            )
            for folder in [
                entry for entry in entries if entry.type == FileType.Directory
            ]:
                entries += file_system.get_file_info(FileSelector(folder.path))
            files = [
                entry
                for entry in entries
                if entry.is_file and entry.base_name[0] not in "._"
            ]
            paths = [file.path.removeprefix(f"{base_path}/") for file in files]
            yield pa.record_batch({"path": pa.array(paths, pa.string())})

    return locations_df.select("place").mapInArrow(list_files, "path string")
