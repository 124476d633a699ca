"""Test that each pipeline stage removes only the documents it targets."""

import random

import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, random_words
from tests.support.compare import assert_same_rows
from tests.support.frames import make_df
from trendlake.llm.piece_model import PieceModel
from trendlake.scratch import materialize


def random_sentence(seed: int, length: int = 100) -> str:
    return " ".join(random_words(random.Random(seed), length))


FOOTER = "first line\nsecond line\nthird line"
CLEAN_DOCS = [
    (1, f"{random_sentence(1)}\n{FOOTER}"),
    (2, random_sentence(2)),
    (None, random_sentence(3)),
    *enumerate(EDGE_CASE_TEXTS, 100),
]
# The toxic text is synthetic test data.
REMOVED_DOCS_BY_STAGE = {
    "toxicity": [(0, f"You are a worthless idiot. I will hurt you.\n{FOOTER}")],
    "line_dedup": [(4, FOOTER)],
    "near_duplicates": [(5, f"{random_sentence(2)} more"), (2, random_sentence(2))],
    "decontamination": [(6, f"{random_sentence(6)} {random_sentence(7, 10).upper()}")],
}


def write_tables(spark, tables_dir, docs) -> str:
    benchmark = make_df(
        spark, "item_id long, text string", [(1, random_sentence(7, 30))]
    )
    benchmark.write.parquet(f"{tables_dir}/benchmark.parquet")
    make_df(spark, "doc_id long, toxic int", [(2, 0)]).write.parquet(
        f"{tables_dir}/labels.parquet"
    )
    make_documents_df(spark, docs).write.parquet(f"{tables_dir}/documents.parquet")
    return str(tables_dir)


def test_each_stage_removes_expected_documents(spark, tmp_path):
    rows = [
        *CLEAN_DOCS,
        *(row for removed in REMOVED_DOCS_BY_STAGE.values() for row in removed),
    ]
    row_with_footer = (3, f"{random_sentence(4)}\n{FOOTER}")
    tables_dir = write_tables(spark, tmp_path, [*rows, row_with_footer])
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, tables_dir), name)
        for row in REMOVED_DOCS_BY_STAGE[name]:
            rows.remove(row)
        expected_row = (
            row_with_footer if name == "toxicity" else (3, random_sentence(4))
        )
        expected = make_documents_df(spark, [*rows, expected_row])
        assert docs.dtypes == expected.dtypes
        assert_same_rows(docs, expected)


@pytest.mark.parametrize("kept", [CLEAN_DOCS, []], ids=["documents", "empty"])
def test_end_to_end_run_encodes_clean_documents(spark, tmp_path, kept):
    removed = (
        [row for rows in REMOVED_DOCS_BY_STAGE.values() for row in rows] if kept else []
    )
    encoded = corpus_pipeline.run(spark, write_tables(spark, tmp_path, kept + removed))
    assert_same_rows(encoded.select("doc_id", PieceModel.load().decode("ids")), kept)
