"""Hadoop FileSystem path helpers for marker files and folder listings."""

import re
import uuid

from pyspark.sql import SparkSession

# Spark's defaults are tuned for remote storage. On local disk, listing folders is faster than
# launching a job, and opening files is cheap enough for one task to read thousands of small ones.
_LOCAL_READ_CONF = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": str(2**31 - 1),
    "spark.sql.files.openCostInBytes": "64k",
}
_LISTING_TASKS_PER_CORE = 4


class Location:
    """A file or folder accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def absolute(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    @property
    def arrow_uri(self) -> str:
        """The absolute, URL-encoded URI of this location for use with PyArrow."""
        uri = self._fs.makeQualified(self._path).toUri().toASCIIString()
        return re.sub(r"^s3[an]:", "s3:", uri)

    @property
    def is_on_disk(self) -> bool:
        """Whether this is on the local file system rather than a distributed or object store."""
        return self._fs.getUri().getScheme() == "file"

    @property
    def reading_defaults(self) -> dict[str, str]:
        """Session defaults tuned for reading many small files from this file system."""
        if self.is_on_disk:
            return _LOCAL_READ_CONF
        # By default, listing runs one task per path (up to 10,000), each reporting to the driver.
        num_tasks = _LISTING_TASKS_PER_CORE * self.spark.sparkContext.defaultParallelism
        return {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_tasks)
        }

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._fs.exists(self._path)

    def make_folder(self) -> None:
        """Create this folder and its parents if they are missing."""
        self._fs.mkdirs(self._path)

    def names(self, folders_only: bool = False) -> list[str]:
        """List entry names in sorted order, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        entries = self._fs.listStatus(self._path)
        entry_names = [
            e.getPath().getName()
            for e in entries
            if not folders_only or e.isDirectory()
        ]
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, content: str = "") -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}.tmp")._path
        stream = self._fs.create(temp_path)
        try:
            stream.write(content.encode())
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._path):
            raise OSError(f"Could not create {self.path}")


class RunScopedFolder(Location):
    """A uniquely named folder owned by this run; the only kind of location that can be deleted."""

    def __init__(self, parent: Location):
        super().__init__(parent.spark, f"{parent.path}/{uuid.uuid4().hex}")

    def remove(self, marker: str | None = None) -> None:
        """Delete ``marker``, then the folder, so a partially deleted folder never looks valid."""
        if marker:
            self._fs.delete((self / marker)._path, False)
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Create the folder and register it for deletion on JVM shutdown."""
        self.make_folder()
        self._fs.deleteOnExit(self._path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat ``path`` literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)
