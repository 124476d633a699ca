"""Test that data round-trips through the landing zone unchanged."""

import pytest

from tests.support.compare import assert_same_rows
from tests.support.frames import make_input_df
from tests.support.tables import write_landing_file, make_landed_record
from trendlake.schemas import LANDED_FIELDS, REQUIRED_FIELDS
from trendlake.sources.inputs import read_input
from trendlake.sources.landing import LandingZone
from trendlake.sources.objects import ObjectStore


@pytest.fixture
def raw(tmp_path):
    return tmp_path / "raw zone+1"


def test_restored_files_round_trip(spark, awkward_dir, raw):
    records_df = read_input(spark, awkward_dir, "landed_videos")
    documents_df = read_input(spark, awkward_dir, "landed_categories")
    zone = LandingZone(spark, str(raw))
    zone.restore(records_df, documents_df)

    assert_same_rows(zone.read_records(), records_df.replace("", None))
    assert_same_rows(
        zone.read_documents(),
        documents_df.filter("body != ''").select("ingestion_date", "body"),
    )
    assert {len(file.relative_to(raw).parts) for file in raw.parent.rglob("*.csv")} == {
        4
    }


def test_columns_are_matched_by_name(spark, raw, either_size):
    headers = [
        LANDED_FIELDS,
        LANDED_FIELDS[::-1],
        ["note", *LANDED_FIELDS],
        REQUIRED_FIELDS,
    ]
    record = make_landed_record(note="extra")
    for i, columns in enumerate(headers):
        write_landing_file(raw, [record], name=f"file {i}+%.csv", columns=columns)
    assert_same_rows(
        LandingZone(spark, str(raw)).read_records(),
        [
            [record[name] if name in header else None for name in LANDED_FIELDS]
            for header in headers
        ],
    )


def test_quoted_crlf_is_preserved_in_file_with_crlf_line_endings(spark, raw):
    records = [
        make_landed_record(description=text)
        for text in ("one\r\ntwo\nthree", "plain", None)
    ]
    description_last = [name for name in LANDED_FIELDS if name != "description"] + [
        "description"
    ]
    for i, columns in enumerate([LANDED_FIELDS, description_last]):
        write_landing_file(
            raw, records, name=f"{i}.csv", columns=columns, line_end="\r\n"
        )
    with (raw / "csv/US/2024-03-15/0.csv").open("ab") as file:
        file.write(b"\r\n")
    expected = [tuple(record.values()) for record in records]
    assert_same_rows(LandingZone(spark, str(raw)).read_records(), expected * 2)


def test_read_records_opens_only_selected_files(spark, raw):
    for name in ("other.csv", "{chosen}*.csv"):
        write_landing_file(raw, [make_landed_record(title=name)], name=name)
    zone = LandingZone(spark, str(raw))
    records_df = zone.read_records(zone.files("csv").filter("path LIKE '%chosen%'"))
    (raw / "csv/US/2024-03-15/other.csv").unlink()
    assert_same_rows(records_df.select("title"), [("{chosen}*.csv",)])


def test_file_with_long_name_is_found_by_object_key(spark, raw):
    name = f"{'long ' * 40}.csv"
    write_landing_file(raw, [make_landed_record()], name=name)
    store = ObjectStore(LandingZone(spark, str(raw)))
    assert_same_rows(store.find(store.keys()), [(f"csv/US/2024-03-15/{name}",) * 2])


def test_object_keys_do_not_allow_path_traversal(spark, raw):
    regions = ["US", "../..", "_hidden", "a:b", "x.csv", "é" * 300]
    records_df = make_input_df(
        spark, "landed_videos", [make_landed_record(region=x) for x in regions]
    )
    store = ObjectStore(LandingZone(spark, str(raw)))
    store.restore(records_df, make_input_df(spark, "landed_categories", []))
    assert all(file.is_relative_to(raw) for file in raw.parent.rglob("*.csv"))
    assert_same_rows(
        store.read_records(store.find(store.keys())).select("region", "source"),
        [(region, f"csv/{region}/2024-03-15/{region}videos.csv") for region in regions],
    )


def test_streamed_documents_are_read_without_relisting_files(spark, raw):
    zone = LandingZone(spark, str(raw))
    file_row = ("json/US/2024-03-12/not on disk.json", 2, None, b"{}")
    batch_df = spark.createDataFrame(
        [file_row], zone.stream_files("json").schema.toNullable()
    )
    assert_same_rows(zone.read_documents(batch_df).select("body"), [("{}",)])
