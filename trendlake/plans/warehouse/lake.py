"""Table definitions for the processed zone."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from trendlake.schemas import FACT_PARTITIONS, MONTH_PARTITIONS
from trendlake.sources.catalog import RegistrationResult, register_folders
from trendlake.sources.location import Location
from trendlake.sources.table import ParquetTable

# Partition columns for each table.
TABLE_PARTITIONS = {
    "trending_videos": FACT_PARTITIONS,
    "category_mapping": ["region"],
    "global_categories": [],
    "enriched_trending": FACT_PARTITIONS,
    "trending_summary": MONTH_PARTITIONS,
}


class Lake:
    """A processed zone: tables under ``parquet/``, plus ``reports/``, ``runs/`` and ``state/``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root)
        self._tables = {
            name: ParquetTable(spark, f"{self.root.path}/parquet/{name}", partition_by)
            for name, partition_by in TABLE_PARTITIONS.items()
        }

    def __getitem__(self, name: str) -> ParquetTable:
        return self._tables[name]

    def state(self, name: str, schema_ddl: str) -> ParquetTable:
        """Return a state table for tracking job progress. It is not registered in the catalog."""
        path = f"{self.root.path}/state/{name}"
        return ParquetTable(self.spark, path, schema=StructType.fromDDL(schema_ddl))

    def register(self, database: str) -> RegistrationResult:
        """Register all written tables in the catalog."""
        return register_folders(self.spark, f"{self.root.path}/parquet", database)
