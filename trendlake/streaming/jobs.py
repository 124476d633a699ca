"""Registry of streaming jobs, defining the source, sink and output reader of each."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from trendlake.plans.chart_rows import read_categories
from trendlake.plans.warehouse.lake import Lake
from trendlake.schemas import MONTH_PARTITIONS
from trendlake.sources.inputs import stream_input
from trendlake.sources.landing import LandingZone
from trendlake.sources.objects import ObjectStore
from trendlake.sources.table import ParquetTable
from trendlake.streaming import charts, events, loader, records
from trendlake.streaming.runner import Checkpoint
from trendlake.streaming.sinks import ChangeLog

# File format of each input table that arrives as files in a landing zone.
_LANDED_FILE_FORMATS = {"landed_videos": "csv", "landed_categories": "json"}


@dataclass(frozen=True)
class Folders:
    """Input and output paths of a job.

    ``source`` is a landing zone for jobs that read landed files, and a directory of input tables
    otherwise. Jobs that need both use ``raw`` as the landing zone path.
    """

    spark: SparkSession
    source: str
    target: str
    raw: str | None = None

    @property
    def zone(self) -> LandingZone:
        """The landing zone at ``raw``, falling back to ``source``."""
        return LandingZone(self.spark, self.raw or self.source)

    @property
    def lake(self) -> Lake:
        """The processed zone at ``target``."""
        return Lake(self.spark, self.target)

    def path(self, name: str) -> str:
        """Return the directory of the named output."""
        return f"{self.target}/{name}"

    def table(
        self, name: str, partition_by: Sequence[str] = MONTH_PARTITIONS
    ) -> ParquetTable:
        """Return the named output as a Parquet table."""
        return ParquetTable(self.spark, self.path(name), partition_by)

    def log(self, name: str) -> ChangeLog:
        """Return the named output as a change log."""
        return ChangeLog(self.spark, self.path(name))


@dataclass(frozen=True)
class Job:
    """A streaming job over the input table named by ``reads``, consumed as rows or landed files."""

    reads: str
    write: Callable[[DataFrame, Folders], DataStreamWriter]
    result: Callable[[Folders], DataFrame]

    def writer(self, paths: Folders, checkpoint: Checkpoint) -> DataStreamWriter:
        """Build the job's stream writer for ``paths``, ready to run with ``checkpoint``."""
        if file_format := _LANDED_FILE_FORMATS.get(self.reads):
            stream = LandingZone(checkpoint.session, paths.zone.root.path).stream_files(
                file_format
            )
        else:
            stream = stream_input(checkpoint.session, paths.source, self.reads)
        return self.write(stream, paths)


def _upserted_table(paths: Folders) -> ParquetTable:
    return records.upserted_table(paths.spark, paths.path("upserted_videos"))


def _appended_table(paths: Folders) -> ParquetTable:
    return records.appended_table(paths.spark, paths.path("appended_videos"))


def _loader_resources(paths: Folders) -> tuple[ObjectStore, Lake, ChangeLog]:
    return ObjectStore(paths.zone), paths.lake, paths.log("loads")


def _entry_versions_table(paths: Folders) -> ParquetTable:
    return charts.versions_table(paths.spark, paths.path("entry_versions"))


def _ledger_table(paths: Folders) -> ParquetTable:
    return paths.table("file_ledger", events.LEDGER_PARTITIONS)


JOBS = {
    "append-facts": Job(
        reads="landed_videos",
        write=lambda stream, paths: records.append_facts(
            stream, paths.zone, _appended_table(paths)
        ),
        result=lambda paths: records.compute_landing_totals(_appended_table(paths)),
    ),
    "upsert-facts": Job(
        reads="landed_videos",
        write=lambda stream, paths: records.upsert_facts(
            stream, paths.zone, _upserted_table(paths)
        ),
        result=lambda paths: records.get_upserted_records(_upserted_table(paths)),
    ),
    "categories": Job(
        reads="landed_categories",
        write=lambda stream, paths: records.maintain_categories(
            stream, paths.zone, paths.lake
        ),
        result=lambda paths: records.union_category_tables(paths.lake),
    ),
    "load": Job(
        reads="file_events",
        write=lambda stream, paths: loader.load_announced_files(
            stream, *_loader_resources(paths)
        ),
        result=lambda paths: loader.get_file_statuses(*_loader_resources(paths)),
    ),
    "route": Job(
        reads="file_events",
        write=lambda stream, paths: events.route_to_ledger(
            stream, paths.log("requests"), _ledger_table(paths)
        ),
        result=lambda paths: events.get_announced_files(_ledger_table(paths)),
    ),
    "readiness": Job(
        reads="file_events",
        write=lambda stream, paths: events.track_readiness(
            stream, paths.log("readiness")
        ),
        result=lambda paths: paths.log("readiness").latest(events.READINESS_KEY),
    ),
    "arrivals": Job(
        reads="file_events",
        write=lambda stream, paths: events.track_arrivals(
            stream, paths.log("arrivals")
        ),
        result=lambda paths: paths.log("arrivals").latest(events.WINDOW_KEY),
    ),
    "bursts": Job(
        reads="file_events",
        write=lambda stream, paths: events.track_slots(stream, paths.log("slots")),
        result=lambda paths: events.compute_bursts(paths.log("slots")),
    ),
    "category-summary": Job(
        reads="chart_entries",
        write=lambda stream, paths: charts.summarise_categories(
            stream,
            read_categories(paths.spark, paths.source),
            paths.table("daily_categories"),
        ),
        result=lambda paths: paths.table("daily_categories")
        .read()
        .drop(*MONTH_PARTITIONS),
    ),
    "daily-top": Job(
        reads="chart_entries",
        write=lambda stream, paths: charts.maintain_top_entries(
            stream, _entry_versions_table(paths), paths.table("daily_top")
        ),
        result=lambda paths: paths.table("daily_top")
        .read()
        .select(*charts.TOP_COLUMNS),
    ),
    "videos": Job(
        reads="chart_entries",
        write=lambda stream, paths: charts.track_videos(stream, paths.log("videos")),
        result=lambda paths: paths.log("videos").latest(["video_id"]),
    ),
}
