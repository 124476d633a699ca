"""Start, stop and resume streaming jobs."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from trendlake.session import clone_session
from trendlake.sources.location import Location

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
_ROCKSDB_PROVIDER = f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider"
_FS_CHECKPOINT_MANAGER = (
    f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
)

# State is never evicted, so store it on disk in RocksDB and use changelog checkpointing.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Renames are atomic on a mounted file system, so the FileSystem-based manager is safe there.
_LOCAL_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": _FS_CHECKPOINT_MANAGER
}


class Checkpoint:
    """The checkpoint directory that stores one streaming job's progress and state.

    Read the job's input through :attr:`session`, which applies defaults for this location to any
    setting not already configured in the caller's session. The number of ``state_partitions`` is
    fixed by the first run; it defaults to the session's shuffle partitions.
    """

    def __init__(
        self, spark: SparkSession, path: str, state_partitions: int | None = None
    ):
        location = Location(spark, path)
        defaults = (
            _STATE_STORE_CONF
            | location.reading_defaults
            | (_LOCAL_CHECKPOINT_CONF if location.is_on_disk else {})
        )
        overrides = (
            {"spark.sql.shuffle.partitions": state_partitions}
            if state_partitions
            else {}
        )
        self.path = path
        self.session = clone_session(spark, overrides, defaults)

    def catch_up(self, writer: DataStreamWriter) -> None:
        """Process all input that has arrived since the last run, then stop."""
        writer.trigger(availableNow=True).start(
            checkpointLocation=self.path
        ).awaitTermination()

    def follow(self, writer: DataStreamWriter, every: str) -> StreamingQuery:
        """Start a query with a processing-time trigger interval such as ``"5 minutes"``."""
        return writer.trigger(processingTime=every).start(checkpointLocation=self.path)
