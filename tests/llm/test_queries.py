"""Test that corpus queries handle empty and edge-case tables and don't need trendlake on executors."""

import os
import subprocess
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.support.frames import make_df
from trendlake.llm import queries

QUERIES = [
    queries.near_duplicate_groups,
    queries.document_languages,
    queries.archived_pages,
    queries.deduplicated_lines,
    queries.document_shards,
    queries.encoded_documents,
    queries.benchmark_contamination,
    queries.document_toxicity,
]
SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, html string, url string",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, toxic int",
}
TEXTS = [
    *enumerate(EDGE_CASE_TEXTS[:-1]),
    (None, None),
    (None, "no id"),
    (1, "same id"),
]
EDGE_CASE_ROWS = {
    "documents": [
        (*row, ("en", None)[n % 2], None, None) for n, row in enumerate(TEXTS)
    ],
    "pages": [(*row, None) for row in TEXTS],
    "benchmark": TEXTS * 2,
    "labels": [(None, 1), (0, 1), (1, None), (4, 0), (4, 0), (5, 1)],
}
CONFLICTING_COLUMNS = (
    "found score held_out toxic is_toxic slot shard encoded findings rules name".split()
)

UNPICKLE_WITHOUT_LIBRARY_SCRIPT = """
import pickle, sys
sys.modules["trendlake"] = None
from pyspark.core import broadcast
broadcast._from_id = lambda _: None
for function in pickle.load(sys.stdin.buffer):
    pickle.loads(function)
"""


@pytest.fixture(scope="module", params=[0, len(TEXTS)], ids=["empty", "odd"])
def tables(request, spark, tmp_path_factory) -> tuple[str, int]:
    tables_dir = tmp_path_factory.mktemp("corpus")
    for name, schema in SCHEMAS.items():
        df = make_df(spark, schema, EDGE_CASE_ROWS[name] if request.param else [])
        extra_columns = {
            column: F.lit("extra")
            for column in CONFLICTING_COLUMNS
            if column not in df.columns
        }
        df.withColumns(extra_columns).coalesce(1).write.parquet(
            f"{tables_dir}/{name}.parquet"
        )
    return str(tables_dir), request.param


@pytest.mark.parametrize("query", QUERIES)
def test_preserves_row_count_and_udfs_unpickle_without_library(
    spark, tables, query, monkeypatch
):
    def spy_dumps(func, *args) -> bytes:
        pickled_funcs.append(original_dumps(func, *args))
        return pickled_funcs[-1]

    (tables_dir, n_rows), pickled_funcs, original_dumps = tables, [], cloudpickle.dumps
    monkeypatch.setattr(cloudpickle, "dumps", spy_dumps)
    assert len(query(spark, tables_dir).toArrow()) == n_rows
    if pickled_funcs and n_rows:
        command = [sys.executable, "-c", UNPICKLE_WITHOUT_LIBRARY_SCRIPT]
        subprocess.run(
            command, input=original_dumps(pickled_funcs), cwd=os.sep, check=True
        )
