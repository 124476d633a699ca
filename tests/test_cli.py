"""End-to-end CLI tests, from staged input files to saved reports."""

import json
import uuid

import pytest
from pyspark.errors import AnalysisException

from tests.support.compare import assert_same_rows
from tests.support.tables import (
    to_csv_bytes,
    to_category_json_bytes,
    make_landed_record,
)
from trendlake.cli import main
from trendlake.query_index import QUERIES


def test_daily_pipeline_end_to_end(spark, tmp_path, capsys, caplog):
    staging_dir = tmp_path / "staging"
    staging_dir.mkdir()
    records = [
        make_landed_record(),
        make_landed_record(video_id="v2", title="hit", views="900000"),
    ]
    (staging_dir / "USvideos.csv").write_bytes(to_csv_bytes(records))
    (staging_dir / "GBvideos.csv").write_bytes(b"made-up,wrong,header\n")
    music_category = {"id": 1, "snippet": {"title": "Music"}}
    (staging_dir / "US_category_id.json").write_bytes(
        to_category_json_bytes(music_category)
    )
    raw_arg = f"--raw={tmp_path}/raw"
    processed_arg = f"--processed={tmp_path}/processed"
    database_arg = f"--database=test_{uuid.uuid4().hex}"

    for _ in range(2):
        main(
            ["ingest", f"--staging={staging_dir}", raw_arg, "--run-at=2024-03-02T05:00"]
        )
        assert "US:csv,US:json" in capsys.readouterr().out
    main(["workflow", raw_arg, processed_arg, database_arg])
    counts = json.loads(capsys.readouterr().out)["clean"]
    assert counts == {
        "new_files": 1,
        "raw_rows": 2,
        "cleaned_rows": 2,
        "merged_rows": 2,
    }
    assert all(
        f"{kind} schema: struct<" in caplog.text for kind in ("CSV", "JSON", "Enriched")
    )
    for command in (
        ["backfill", raw_arg],
        ["repair"],
        ["purge"],
        ["compact"],
        ["catalog", database_arg],
    ):
        main([*command, processed_arg])
    main(["reports", processed_arg, "--as-of=2024-03-02"])

    top_trending_df = spark.read.parquet(f"{tmp_path}/processed/reports/top_trending")
    assert_same_rows(
        top_trending_df.select("trending_rank", "title", "category_title"),
        [(1, "hit", "Music"), (2, "title", "Music")],
    )

    path_args = [f"--source={tmp_path}/raw", f"--target={tmp_path}"]
    main(["stream", "append-facts", *path_args, f"--checkpoint={tmp_path}/progress"])
    assert spark.read.parquet(f"{tmp_path}/appended_videos").count() == 2


def test_query_writes_result_and_fails_if_output_exists(spark, sample_dir, tmp_path):
    command = [
        "query",
        "views_p90",
        f"--tables={sample_dir}",
        f"--output={tmp_path}/result",
    ]
    main(command)
    result_df = spark.read.parquet(f"{tmp_path}/result")
    assert_same_rows(result_df, QUERIES["views_p90"](spark, sample_dir))
    with pytest.raises(AnalysisException, match="already exists"):
        main(command)


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(QUERIES)
