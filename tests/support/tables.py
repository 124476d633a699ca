"""Factories for test input rows and files. All data is synthetic."""

import csv
import io
import json
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trendlake.schemas import CHART_FIELDS, INPUT_SCHEMAS, LANDED_FIELDS

RUN_AT = datetime(2024, 3, 15, 1, tzinfo=UTC)


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[name]))
    )


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write all six input tables as Parquet; omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def make_chart_row(**overrides) -> dict:
    return {
        "video_id": "v1",
        "trending_date": date(2024, 3, 1),
        "region": "US",
        "title": "title",
        "channel_title": "channel",
        "category_id": 1,
        "published_at": datetime(2024, 2, 28, 2, tzinfo=UTC),
        "tags_array": [],
        "views": 100_000,
        "likes": 5000,
        "dislikes": 200,
        "comment_count": 1500,
        "comments_disabled": False,
        "ratings_disabled": False,
        "video_error_or_removed": False,
        "description": "",
        "processed_at": RUN_AT,
    } | overrides


def make_landed_record(**overrides) -> dict:
    return {
        "video_id": "v1",
        "trending_date": "24.01.03",
        "title": "title",
        "channel_title": "channel",
        "category_id": "1",
        "publish_time": "2024-02-28T02:00:00.000Z",
        "tags": '"one"|"two"',
        "views": "100000",
        "likes": "5000",
        "dislikes": "200",
        "comment_count": "1500",
        "thumbnail_link": "https://images.example/v1.jpg",
        "comments_disabled": "False",
        "ratings_disabled": "False",
        "video_error_or_removed": "False",
        "description": "text",
        "region": "US",
        "ingestion_date": "2024-03-15",
    } | overrides


def make_category_row(category_id, region, title, assignable=True) -> dict:
    return {
        "category_id": category_id,
        "region": region,
        "category_title": title,
        "is_assignable": assignable,
        "processed_at": RUN_AT,
    }


def make_category_document(
    doc_id: int, region, ingestion_date: date, *categories: tuple
) -> dict:
    field_names = ("category_id", "category_title", "assignable")
    category_records = [
        dict(zip(field_names, values, strict=False)) for values in categories
    ]
    body = json.dumps({"region": region, "categories": category_records}, indent=2)
    object_key = f"json/{region}/{ingestion_date}/{region}_category_id.json"
    return {
        "doc_id": doc_id,
        "object_key": object_key,
        "ingestion_date": ingestion_date,
        "body": body,
    }


def make_s3_notification(message_id: int, offset_seconds: int, *files: tuple) -> dict:
    objects = [{"key": key, "size": size} for key, size in files]
    return {
        "message_id": message_id,
        "sent_at": RUN_AT + timedelta(seconds=offset_seconds),
        "records": [
            {"s3": {"bucket": {"name": "raw"}, "object": obj}} for obj in objects
        ],
    }


def make_staged_file(file_id: int, name: str, content: bytes, run: int = 0) -> dict:
    run_at = RUN_AT + timedelta(hours=run)
    return {"file_id": file_id, "run_at": run_at, "file_name": name, "content": content}


def to_csv_bytes(records: list[dict], columns=CHART_FIELDS, line_end="\n") -> bytes:
    lines = []
    for values in [
        columns,
        *([record.get(name) for name in columns] for record in records),
    ]:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(values)
        lines.append(buffer.getvalue().removesuffix("\r\n") + line_end)
    return "".join(lines).encode()


def write_landing_file(
    raw_dir: Path,
    records: list[dict],
    name="videos.csv",
    columns=LANDED_FIELDS,
    line_end="\n",
) -> None:
    """Write a CSV file to the landing zone, under the first record's region and ingestion date."""
    partition_dir = (
        raw_dir / "csv" / records[0]["region"] / records[0]["ingestion_date"]
    )
    partition_dir.mkdir(parents=True, exist_ok=True)
    (partition_dir / name).write_bytes(to_csv_bytes(records, columns, line_end))


def write_landing_document(raw_dir: Path, document: dict) -> None:
    """Write a category document to the landing zone, under its ingestion date."""
    partition_dir = raw_dir / "json" / "any" / str(document["ingestion_date"])
    partition_dir.mkdir(parents=True, exist_ok=True)
    (partition_dir / f"{document['doc_id']}.json").write_bytes(
        document["body"].encode()
    )


def to_category_json_bytes(*items) -> bytes:
    return json.dumps({"kind": "list", "items": items}, indent=1).encode()
