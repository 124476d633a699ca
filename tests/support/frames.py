"""Helpers for building small DataFrames and inspecting output files and query plans."""

import contextlib
import io
from collections import Counter
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support.tables import make_arrow_table


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def make_input_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def evaluate_expression(spark: SparkSession, expression: Column, texts) -> list:
    """Evaluate an expression on a ``text`` column and return one result per input string."""
    df = make_df(spark, "text string", [(text,) for text in texts])
    return df.select(expression).toArrow()[0].to_pylist()


def list_data_files(table_dir: Path) -> set[Path]:
    """Return a table's non-hidden Parquet files, relative to its directory."""
    files = {file.relative_to(table_dir) for file in table_dir.rglob("*.parquet")}
    return {file for file in files if not any(part[0] in "_." for part in file.parts)}


def count_files_per_partition(table_dir: Path) -> Counter:
    return Counter(str(file.parent) for file in list_data_files(table_dir))


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()
