"""Tests that check ingestion against Python's built-in parsers and verify its output files."""

import json
from datetime import datetime

import pytest

from tests.support.compare import assert_same_rows
from tests.support.frames import make_input_df
from tests.support.staged import (
    parse_csv_records,
    get_regional_files,
    read_staged_rows,
    get_attempted_files,
)
from tests.support.tables import (
    to_csv_bytes,
    to_category_json_bytes,
    make_landed_record,
    make_s3_notification,
    make_staged_file,
    write_tables,
)
from trendlake.plans.ingest import chart_files, queries, routing, runs
from trendlake.schemas import CHART_FIELDS, LANDED_FIELDS, REQUIRED_FIELDS
from trendlake.sources.inputs import read_input
from trendlake.sources.landing import LandingZone
from trendlake.sources.table import create_scratch_table


def test_chart_records_match_reference_parser(spark, tables_dir):
    expected = [
        (file.file_id, file.region, file.run_at.date(), *row)
        for file in get_regional_files(tables_dir)
        if file.kind == "csv"
        for row in file.rows or []
    ]
    assert_same_rows(queries.ingest_csv_files(spark, tables_dir), expected)


def test_categories_match_reference_parser(spark, tables_dir):
    expected = [
        (file.file_id, position, file.region, file.run_at.date(), *row, len(file.rows))
        for file in get_regional_files(tables_dir)
        if file.kind == "json"
        for position, row in enumerate(file.rows or [], start=1)
    ]
    assert_same_rows(queries.ingest_category_files(spark, tables_dir), expected)


def test_run_manifest_summarizes_each_run(spark, tables_dir):
    attempted_files = get_attempted_files(tables_dir)
    expected = []
    for run_at in {row["run_at"] for row in read_staged_rows(tables_dir)}:
        files = [file for file in attempted_files if file.run_at == run_at]
        accepted = [
            f"{file.region}:{file.kind}" for file in files if file.rows is not None
        ]
        rejected = [file.region for file in files if file.rows is None]
        joined_lists = ",".join(accepted), ",".join(rejected)
        expected.append(
            (run_at, run_at.date(), len(accepted), len(rejected), *joined_lists)
        )
    assert_same_rows(queries.ingest_run_manifest(spark, tables_dir), expected)


def test_rejected_files_match_reference_parser(spark, tables_dir):
    rejected_files = [
        file for file in get_regional_files(tables_dir) if file.rows is None
    ]
    assert_same_rows(
        queries.rejected_staged_files(spark, tables_dir).drop("error"),
        [
            (file.file_id, file.run_at, file.region, file.kind)
            for file in rejected_files
        ],
    )


def test_rejected_files_include_error_message(spark, tmp_path):
    # The malformed files are synthetic.
    header = to_csv_bytes([], REQUIRED_FIELDS)
    csv_by_error = {
        "missing required columns: views, likes": to_csv_bytes([], REQUIRED_FIELDS[:4]),
        "a record has 7 fields, the header 6": header + b"1,2,3,4,5,6,7\n",
    }
    json_by_error = {
        "not valid UTF-8": b"\xff",
        "not a single JSON object": to_category_json_bytes() + b'],"x":[1',
        "no array of items": b"{}",
        "an item has no integer id": to_category_json_bytes(
            {"id": "x", "snippet": {"title": "t"}}
        ),
        "an item has no title": to_category_json_bytes({"id": "1", "snippet": {}}),
    }
    file_names = ["USvideos.csv"] * len(csv_by_error) + ["US_category_id.json"] * len(
        json_by_error
    )
    named_contents = zip(
        file_names, (csv_by_error | json_by_error).values(), strict=True
    )
    files = [
        make_staged_file(file_id, *file, run=file_id)
        for file_id, file in enumerate(named_contents)
    ]
    rejected_df = queries.rejected_staged_files(
        spark, write_tables(tmp_path, staged_files=files)
    )
    assert_same_rows(
        rejected_df.select("file_id", "error"), enumerate(csv_by_error | json_by_error)
    )


def test_header_audit_reports_schema_drift(spark, tables_dir):
    def audit_header(columns: list[str]) -> tuple:
        missing = set(CHART_FIELDS) - set(columns)
        missing_groups = missing & set(REQUIRED_FIELDS), missing - set(REQUIRED_FIELDS)
        joined_lists = [
            ",".join(sorted(group))
            for group in (*missing_groups, set(columns) - set(CHART_FIELDS))
        ]
        positions = [columns.index(name) for name in CHART_FIELDS if name in columns]
        return len(columns), *joined_lists, positions != sorted(positions)

    csv_files = [
        row for row in read_staged_rows(tables_dir) if row["file_name"].endswith(".csv")
    ]
    expected = [
        (row["file_id"], *audit_header(parse_csv_records(row["content"])[0]))
        for row in csv_files
    ]
    assert_same_rows(queries.csv_header_audit(spark, tables_dir), expected)


@pytest.fixture(scope="module")
def raw(spark, awkward_dir, tmp_path_factory):
    """Return a landing zone directory populated by ingesting all edge-case runs."""
    landing_dir = tmp_path_factory.mktemp("raw")
    staged_df = read_input(spark, awkward_dir, "staged_files")
    runs.ingest_runs(staged_df, LandingZone(spark, str(landing_dir)))
    return landing_dir


def test_lands_all_and_only_accepted_chart_files(spark, awkward_dir, raw):
    expected = [
        (*row, file.region, str(file.run_at.date()))
        for file in get_attempted_files(awkward_dir)
        if file.kind == "csv"
        for row in file.rows or []
    ]
    assert_same_rows(LandingZone(spark, str(raw)).read_records(), expected)


def test_lands_all_and_only_accepted_category_files(awkward_dir, raw):
    def read_category_file(path) -> tuple:
        document = json.loads(path.read_text())
        rows = [tuple(category.values())[:3] for category in document["categories"]]
        return *path.parts[-3:-1], document["region"], document["category_count"], rows

    accepted_files = [
        f
        for f in get_attempted_files(awkward_dir)
        if f.kind == "json" and f.rows is not None
    ]
    assert_same_rows(
        map(read_category_file, raw.glob("json/*/*/*")),
        [
            (f.region, str(f.run_at.date()), f.region, len(f.rows), f.rows)
            for f in accepted_files
        ],
    )


def test_manifests_and_ingest_log_record_every_attempted_file(spark, awkward_dir, raw):
    expected = [
        (
            f.run_at,
            f.region,
            f.kind,
            f.rows is None,
            None if f.rows is None else len(f.rows),
        )
        for f in get_attempted_files(awkward_dir)
    ]
    manifest_entries = []
    for path in raw.glob("manifests/*/*.json"):
        manifest = json.loads(path.read_text())
        assert manifest["ingestion_date"] == path.parent.name
        run_at = datetime.fromisoformat(manifest["run_at"])
        details = manifest["details"]
        for file in details["processed"] + details["errors"]:
            outcome = bool(file.get("error")), file.get("row_count")
            manifest_entries.append((run_at, file["region"], file["type"], *outcome))
    assert_same_rows(manifest_entries, expected)

    log_df = runs.get_ingest_log(LandingZone(spark, str(raw))).read()
    outcome = "error IS NOT NULL", "if(error IS NULL, row_count, NULL)"
    assert_same_rows(
        log_df.selectExpr("run_at", "region", "file_type", *outcome), expected
    )


def test_large_file_lands_in_parts_and_is_rejected_if_any_part_is_invalid(
    spark, tmp_path, as_if_large
):
    records = [
        make_landed_record(video_id=f"v{i}", note=f"note\n{i}") for i in range(25)
    ]
    content = to_csv_bytes(records, ["note", *CHART_FIELDS])
    files = [
        make_staged_file(1, "USvideos.csv", content),
        make_staged_file(2, "GBvideos.csv", content + b"," * 17),
    ]
    parts_df = chart_files.parse(
        make_input_df(spark, "staged_files", files), records_per_part=10
    )
    accepted_df = chart_files.accepted(parts_df, chart_files.verdicts(parts_df))
    chart_files.land(accepted_df, LandingZone(spark, str(tmp_path)))

    landed_parts = [
        parse_csv_records(path.read_bytes()) for path in tmp_path.glob("csv/*/*/*")
    ]
    columns = [*LANDED_FIELDS, "note"]
    assert [header for header, *_ in landed_parts] == [columns] * 3
    assert_same_rows(
        [row for _, *rows in landed_parts for row in rows],
        [[record[name] for name in columns] for record in records],
    )


def test_dispatch_creates_job_requests_only_for_routed_files(spark):
    files = [
        ("csv/US/2024-03-15/a.csv", 1),
        ("json/b.json", 1),
        ("csv/c.csv", 0),
        ("d.txt", 1),
    ]
    routes_df = routing.route_events(
        make_input_df(spark, "file_events", [make_s3_notification(1, 0, *files)])
    )
    requests_table = create_scratch_table(spark, "requests")
    skipped_table = create_scratch_table(spark, "skipped")
    routing.dispatch(routes_df, requests_table, skipped_table)
    assert_same_rows(
        requests_table.read().select(
            "job", "bucket", "object_key", "file_type", "region", "file_date"
        ),
        [
            ("clean", "raw", "csv/US/2024-03-15/a.csv", "csv", "US", "2024-03-15"),
            ("categories", "raw", "json/b.json", "json", "unknown", "unknown"),
        ],
    )
    assert_same_rows(
        skipped_table.read().select("object_key", "route"),
        [("csv/c.csv", "empty"), ("d.txt", "unsupported")],
    )
