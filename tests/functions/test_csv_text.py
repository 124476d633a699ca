"""Test CSV column parsing and formatting against Python's csv module, using synthetic data."""

import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from tests.support.awkward import EDGE_CASE_TEXTS
from tests.support.frames import evaluate_expression
from tests.support.tables import to_csv_bytes
from trendlake.functions import csv_text


def read(document: str) -> list[list[str]]:
    return [row for row in csv.reader(io.StringIO(document, newline="")) if row]


def parsed(document):
    return F.transform(csv_text.records(document), csv_text.fields)


@pytest.fixture(scope="module")
def documents() -> list[str]:
    rng = random.Random(1)

    def make_document() -> str:
        records = [
            {
                name: "".join(rng.choices('a,"\n\r\\ é😀', k=rng.randrange(6)))
                for name in "xyz"
            }
            for _ in range(rng.randrange(8))
        ]
        text = to_csv_bytes(records, "xyz", rng.choice(["\n", "\r\n", "\n\n"])).decode()
        return text.rstrip("\r\n") if rng.random() < 0.5 else text

    return [make_document() for _ in range(300)]


def test_parsing_matches_csv_module(spark, documents):
    assert evaluate_expression(spark, parsed("text"), documents) == [
        read(text) for text in documents
    ]


def test_blocks_split_on_record_boundaries(spark, documents):
    parsed_blocks = F.flatten(
        F.transform(csv_text.split_into_blocks("text", 2), parsed)
    )
    assert evaluate_expression(spark, parsed_blocks, documents) == [
        read(text) for text in documents
    ]


def test_megabyte_field_is_not_truncated(spark):
    value = 'line, "quoted"\n' * 70_000
    document = to_csv_bytes([{"x": value}], "x").decode()
    assert evaluate_expression(spark, parsed("text"), [document]) == [[["x"], [value]]]


def test_formatted_records_round_trip(spark):
    line = csv_text.format_record(csv_text.quoted(F.col("text")), F.lit("end"))
    csv_output = "".join(evaluate_expression(spark, line, EDGE_CASE_TEXTS))
    assert read(csv_output) == [[text or "", "end"] for text in EDGE_CASE_TEXTS]
