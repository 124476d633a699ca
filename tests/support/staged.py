"""Reference parsers for staged files, built on Python's ``csv`` and ``json`` modules."""

import csv
import io
import json
import re
from dataclasses import dataclass
from datetime import datetime

import pyarrow.parquet as pq

from trendlake.schemas import CHART_FIELDS, REGIONS, REQUIRED_FIELDS

_REGION_AND_KIND_BY_FILE_NAME = {
    name: (region, kind)
    for region in REGIONS
    for kind, name in (
        ("csv", f"{region}videos.csv"),
        ("json", f"{region}_category_id.json"),
    )
}


@dataclass
class StagedFile:
    """A staged file for a supported region; ``rows`` is None if the file must be rejected."""

    file_id: int
    run_at: datetime
    region: str
    kind: str
    rows: list[tuple] | None


def read_staged_rows(tables_dir: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/staged_files.parquet").to_pylist()


def get_regional_files(tables_dir: str) -> list[StagedFile]:
    """Return the staged files for supported regions, in the order a run processes them."""
    recognized_rows = [
        row
        for row in read_staged_rows(tables_dir)
        if row["file_name"] in _REGION_AND_KIND_BY_FILE_NAME
    ]
    recognized_rows.sort(
        key=lambda row: list(_REGION_AND_KIND_BY_FILE_NAME).index(row["file_name"])
    )
    parsers = {"csv": _parse_chart_rows, "json": _parse_category_rows}
    return [
        StagedFile(
            row["file_id"], row["run_at"], region, kind, parsers[kind](row["content"])
        )
        for row in recognized_rows
        for region, kind in [_REGION_AND_KIND_BY_FILE_NAME[row["file_name"]]]
    ]


def get_attempted_files(tables_dir: str) -> list[StagedFile]:
    """Return regional files, excluding category files whose chart file failed in the same run."""
    files = get_regional_files(tables_dir)
    failed_keys = {
        (f.run_at, f.region) for f in files if f.kind == "csv" and f.rows is None
    }
    return [
        f for f in files if f.kind == "csv" or (f.run_at, f.region) not in failed_keys
    ]


def parse_csv_records(content: bytes) -> list[list[str]]:
    return list(
        csv.reader(io.StringIO(content.decode(errors="replace"), newline=""))
    ) or [[]]


def _parse_chart_rows(content: bytes) -> list[tuple] | None:
    header, *rows = parse_csv_records(content)
    if set(REQUIRED_FIELDS) - set(header) or any(
        len(row) > len(header) for row in rows
    ):
        return None
    records = [dict(zip(header, row, strict=False)) for row in rows if row]
    return [
        tuple(record.get(name) or None for name in CHART_FIELDS) for record in records
    ]


def _parse_category_rows(content: bytes) -> list[tuple] | None:
    try:
        document = json.loads(content.decode())
    except ValueError:
        return None
    match document:
        case {"items": list(items)} if all(
            rows := [_parse_category(item) for item in items]
        ):
            return rows
    return None


def _parse_category(item: object) -> tuple | None:
    match item:
        case {
            "id": int(category_id) | str(category_id),
            "snippet": {"title": title, **rest},
        }:
            if (
                re.fullmatch(r"-?[0-9]+", str(category_id))
                and -(2**31) <= int(category_id) < 2**31
            ):
                return int(category_id), title, rest.get("assignable", False)
    return None
