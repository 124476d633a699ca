"""Register Parquet folders as external tables in the catalog."""

import functools
import logging
import re
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from trendlake.session import run_concurrently
from trendlake.sources.location import Location
from trendlake.sources.table import ParquetTable

log = logging.getLogger(__name__)

_IDENTIFIER_PATTERN = re.compile(r"\w+", re.ASCII)


@dataclass(frozen=True)
class RegistrationResult:
    """Names of the tables that were created, were updated, or no longer have a data folder."""

    created: list[str]
    updated: list[str]
    vanished: list[str]


def register_folders(
    spark: SparkSession, root: str, database: str
) -> RegistrationResult:
    """Register each folder under ``root`` as an external table of ``database``.

    The schema and partitions are discovered from the files. Subsequent calls add new columns and
    partitions. A column missing from newer files is retained and reads as null, and a table whose
    folder no longer exists is reported but not dropped.
    """
    if not _IDENTIFIER_PATTERN.fullmatch(database):
        raise ValueError(f"Not a database name: {database!r}")
    location = Location(spark, root)
    database_path = (location / "_database").absolute
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION :home",
        {"home": database_path},
    )
    catalog_tables = spark.sql(f"SHOW TABLES IN `{database}`").collect()
    existing = {table.tableName for table in catalog_tables if not table.isTemporary}

    folders = {
        name.lower(): location / name
        for name in location.names(folders_only=True)
        if _IDENTIFIER_PATTERN.fullmatch(name) and (location / name).names()
    }
    registrations = [
        functools.partial(
            _register_table, folder, f"`{database}`.`{name}`", name in existing
        )
        for name, folder in folders.items()
    ]
    run_concurrently(spark, *registrations)

    discovered = set(folders)
    result = RegistrationResult(
        sorted(discovered - existing),
        sorted(discovered & existing),
        sorted(existing - discovered),
    )
    for name in result.vanished:
        log.warning(
            "The folder of %s.%s has vanished; the table is kept", database, name
        )
    log.info(
        "Catalog %s: created %s, updated %s", database, result.created, result.updated
    )
    return result


def _register_table(folder: Location, table: str, is_known: bool) -> None:
    spark = folder.spark
    partition_by = _discover_partition_columns(folder)
    stored_schema = ParquetTable(spark, folder.path, partition_by).schema
    schema = StructType(
        [field for field in stored_schema if not field.name.startswith("_")]
    )
    if is_known:
        existing_columns = {name.lower() for name in spark.table(table).columns}
        new_columns = StructType(
            [field for field in schema if field.name.lower() not in existing_columns]
        )
        if new_columns.fields:
            spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({new_columns.toDDL()})")
    else:
        quoted_columns = ", ".join(f"`{name}`" for name in partition_by)
        partition_clause = f"PARTITIONED BY ({quoted_columns})" if partition_by else ""
        spark.sql(
            f"CREATE TABLE {table} ({schema.toDDL()}) USING parquet {partition_clause} LOCATION :path",
            {"path": folder.absolute},
        )
    if partition_by:
        spark.sql(f"REPAIR TABLE {table} SYNC PARTITIONS")
    spark.catalog.refreshTable(table)


def _discover_partition_columns(folder: Location) -> list[str]:
    """Infer partition columns from the first ``name=value`` folder at each level."""
    partitions = [name for name in folder.names(folders_only=True) if "=" in name]
    return (
        [
            partitions[0].split("=")[0],
            *_discover_partition_columns(folder / partitions[0]),
        ]
        if partitions
        else []
    )
