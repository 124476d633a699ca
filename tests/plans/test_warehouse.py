"""Test the output and rerun behaviour of the daily workflow and its jobs."""

import re
import uuid
from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support.compare import assert_same_rows, select
from tests.support.frames import make_input_df
from tests.support.tables import (
    make_landed_record,
)
from trendlake.plans.warehouse import clean, queries
from trendlake.plans.warehouse.lake import Lake
from trendlake.sources.landing import LandingZone


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "processed"))


def test_clean_job_keeps_valid_record_over_malformed_duplicate_and_is_idempotent(
    spark, lake
):
    records = [
        make_landed_record(),
        make_landed_record(views="n/a", ingestion_date="2024-04-01"),
    ] * 2
    for _ in range(2):
        landed_df = make_input_df(spark, "landed_videos", records)
        counts = clean.run_clean_job(landed_df, lake["trending_videos"])
        assert counts == {"raw_rows": 4, "cleaned_rows": 1}
    stored_df = lake["trending_videos"].read()
    assert set(stored_df.columns) == {*clean.FACT_COLUMNS, "processed_at"}
    assert_same_rows(stored_df.select("video_id", "views"), [("v1", 100_000)])
