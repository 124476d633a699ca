"""Small input tables covering edge cases. All data, including the corrupt text, is synthetic."""

import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from tests.support.tables import (
    RUN_AT,
    make_category_row,
    make_category_document,
    make_chart_row,
    to_csv_bytes,
    to_category_json_bytes,
    make_landed_record,
    make_s3_notification,
    make_staged_file,
    write_tables,
)
from trendlake.schemas import CHART_FIELDS, REQUIRED_FIELDS

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "plain",
    "Plain",
    "  padded  ",
    "\ttab　",
    "a,b",
    '"',
    '""',
    '"quoted" start',
    'ends "quoted"',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "two\r\nlines\r\n",
    "lone\rreturn",
    "#comment",
    "null",
    "é 日本語 😀",
    "～",
    "😀",
]


def write_edge_case_tables(output_dir: Path) -> str:
    rng = random.Random(7)
    return write_tables(
        output_dir,
        chart_entries=_make_chart_entries(rng),
        region_categories=_make_region_categories(),
        landed_videos=_make_landed_videos(rng, 400),
        landed_categories=_make_landed_categories(rng),
        file_events=_make_file_events(rng),
        staged_files=_make_staged_files(rng),
    )


def _make_chart_entries(rng: random.Random) -> list[dict]:
    dates = [
        date(2023, 12, 30) + timedelta(n)
        for n in (0, 1, 2, 3, 5, 9, 32, 33, 34, 35, 62, 63)
    ]
    tags = ['"a"', "A", ' "b" ', "c", "d e", "É", "é", "", '""', None, "～", "😀"]
    run_times = [
        datetime(2023, 12, 31, 23, tzinfo=UTC),
        datetime(2024, 1, 1, tzinfo=UTC),
        RUN_AT,
    ]
    rows_by_key = {}
    for _ in range(500):
        video_num = rng.randrange(40)
        channels = [
            f"c{video_num // 2}",
            f"c{video_num // 2}",
            f"c{video_num // 3 * 2}",
            None,
        ]
        video_tags = [f"t{video_num // 4}", f"u{video_num // 5}"]
        row = make_chart_row(
            video_id=rng.choice([f"v{video_num}", f"v{video_num}", "V1", ""]),
            trending_date=rng.choice([*dates, None]),
            region=rng.choice(["US", "US", "US", "GB", "IN", "us", "", None]),
            title=rng.choice([*EDGE_CASE_TEXTS, "long title " * 3]),
            channel_title=rng.choice(channels),
            category_id=rng.choice([1, 1, 2, 3, 4, 2**40, None]),
            published_at=rng.choice(
                [None, RUN_AT - timedelta(hours=rng.randrange(3000))]
            ),
            tags_array=rng.choice([None, [], rng.choices(tags, k=4), video_tags]),
            views=rng.choice([0, -5, 100, 100, 3200, 2**33, rng.randrange(10**6)]),
            likes=rng.choice([None, 0, 1, 2, 5, 10, -3, rng.randrange(10**4)]),
            dislikes=rng.choice([None, 0, 0, 0, 2]),
            comment_count=rng.choice([None, 0, 0, 0, 0, 7]),
            comments_disabled=rng.choice([None, True, False]),
            ratings_disabled=rng.choice([None, False]),
            description="😀" * rng.choice([0, 200, 201, 1000, 1001]),
            processed_at=rng.choice(run_times),
        )
        rows_by_key[
            row["video_id"], row["trending_date"], row["region"], row["processed_at"]
        ] = row
    unique_rows = list(rows_by_key.values())
    duplicate_rows = [make_chart_row(video_id="copied", channel_title="")] * 200
    return unique_rows + rng.choices(unique_rows, k=30) + duplicate_rows


def _make_region_categories() -> list[dict]:
    return [
        *[
            make_category_row(1, region, "Music")
            for region in ("US", "GB", "IN", "", None)
        ],
        make_category_row(2, "US", "Music"),
        make_category_row(2, "GB", "music ", False),
        make_category_row(3, "US", None, None),
        make_category_row(4, "GB", "😀"),
        make_category_row(4, "IN", "～"),
        make_category_row(None, "US", "No id"),
    ]


def _make_landed_videos(rng: random.Random, count: int) -> list[dict]:
    numbers = ["0", "7", "7", " 12 ", "+5", "-0", "007", "-1", "1,200", "1.0", "1e3"]
    numbers += ["\t5", "5\n", "٣", "", None, str(2**31), str(2**63)]
    trending_dates = ["24.01.03", "24.01.03", "24.01.01", "24.29.02", "23.29.02"]
    trending_dates += ["24.1.3", "24.01.03 ", "2024-03-01", "", None]
    timestamps = ["2024-02-29T23:59:59.999Z", "2023-02-29T00:00:00.000Z"]
    timestamps += ["2024-01-01T24:00:00.000Z", None]
    timestamps += [
        "1969-12-31T23:30:00.000Z",
        "2024-03-07T10:50:46Z",
        "2024-03-07T10:50:46.000+02:00",
    ]
    ingestion_dates = ["2024-03-15", "2024-03-15", "2024-04-02", "soon", "", None]
    records = [
        make_landed_record(
            video_id=rng.choice(
                [f"v{rng.randrange(12)}"] * 5 + ["#ERROR", " ", "", None]
            ),
            trending_date=rng.choice(trending_dates),
            title=rng.choice(EDGE_CASE_TEXTS),
            channel_title=rng.choice(EDGE_CASE_TEXTS),
            category_id=rng.choice([*numbers, "1", "1", "2"]),
            publish_time=rng.choice(timestamps),
            tags=rng.choice(
                [None, "", "[none]", "[none]|a", "|", '"a"|""b""|a| "a"|"x"y"|']
            ),
            views=rng.choice(numbers + ["7"] * 20),
            likes=rng.choice([*numbers, str(2**63 - 1)]),
            dislikes=rng.choice(numbers),
            comment_count=rng.choice(numbers),
            comments_disabled=rng.choice(
                ["True", "FALSE", "tRuE", " true", "t", "1", "", None]
            ),
            description=rng.choice(EDGE_CASE_TEXTS),
            region=rng.choice(["US", "US", "US", "01", "../a b%=", "", None]),
            ingestion_date=rng.choice(ingestion_dates),
        )
        for _ in range(count)
    ]
    return records + rng.choices(records, k=count // 10)


def _make_landed_categories(rng: random.Random) -> list[dict]:
    documents = [
        make_category_document(
            doc_id,
            rng.choice(["US", "US", "GB", "01", "", None]),
            date(2023, 12, 31) + timedelta(rng.choice([0, 1, 4, 33, 70])),
            *[
                (
                    rng.choice([1, 2, 4, 7, None]),
                    rng.choice(["Music", "Music", "music ", "～", "😀", "", None]),
                    rng.choice([True, False, None]),
                )[: rng.choice([0, 2, 3, 3, 3])]
                for _ in range(rng.randrange(5))
            ],
        )
        for doc_id in range(50)
    ]
    latest_doc = make_category_document(
        0, "US", date(2024, 6, 1), (1, "Broken", True), (9, "Broken", True)
    )
    invalid_bodies = [
        "",
        "[]",
        "null",
        "{}",
        '{"categories": {}}',
        latest_doc["body"][:-2],
        latest_doc["body"][:-30],
    ]
    invalid_bodies += [latest_doc["body"] + "x", latest_doc["body"] + "}"]
    invalid_bodies += [latest_doc["body"] * 2, latest_doc["body"].replace('"', "'")]
    return documents + [
        latest_doc | {"doc_id": -1 - i, "body": body}
        for i, body in enumerate(invalid_bodies)
    ]


def _make_file_events(rng: random.Random) -> list[dict]:
    keys = ["csv/US/2024-03-15/USvideos.csv", "json/US/2024-03-15/US.json"]
    keys += ["json/GB/2024-04-01/GB.json", "csv%2FUS%2F2024-03-15%2FUSvideos.csv"]
    keys += ["csv/a.csv", "csv/US/a+b.csv", "csv///.csv", "csv/x.CSV"]
    keys += ["csv/US/x/100%+caf%C3%A9%2B%2541%4.csv", "csv/US/x/y.json"]
    keys += ["no-dot", "csv/a/b/c\n/d.csv", "", None]
    sizes = [None, 0, -1, 5, 9, 2**33]
    offset_seconds, messages = 0, []
    for message_id in range(80):
        offset_seconds += rng.choice([0, 1, 300, 600, 600, 601, 4000])
        files = [(rng.choice(keys), rng.choice(sizes)) for _ in range(rng.randrange(5))]
        messages.append(make_s3_notification(message_id, offset_seconds, *files))
    messages.append(make_s3_notification(80, 0) | {"records": None})
    record_without_bucket = {"s3": {"object": {"key": keys[0], "size": 1}}}
    messages.append(
        make_s3_notification(81, 0) | {"records": [None, record_without_bucket]}
    )
    messages += rng.choices(messages, k=30)
    rng.shuffle(messages)
    return messages


def _make_staged_files(rng: random.Random) -> list[dict]:
    def make_records() -> list[dict]:
        return _make_landed_videos(rng, 20)

    minimal_header = ",".join(REQUIRED_FIELDS).encode()
    csv_payloads = [
        to_csv_bytes(make_records()),
        to_csv_bytes(make_records(), line_end="\r\n"),
        to_csv_bytes(make_records(), CHART_FIELDS[::-1]),
        to_csv_bytes(
            make_records(), ["extra, quoted", "region", *REQUIRED_FIELDS, "Views"]
        ),
        to_csv_bytes(make_records(), [name.upper() for name in CHART_FIELDS]),
        to_csv_bytes([]),
        b"\xef\xbb\xbf" + to_csv_bytes(make_records()),
        b"\xef\xbb\xbf" + to_csv_bytes(make_records(), CHART_FIELDS[::-1]),
        b"\n" + to_csv_bytes(make_records()),
        b"",
        minimal_header,
        minimal_header
        + b'\n\nshort,row\r\n\r\n""\n,\n \nv,5" disk,bad\xff\xe2\x82 \xed\xa0\x80,1,2,3',
        minimal_header + b"\nv,t,c,1,2,3\nv,t,c,1,2,3,\n",
    ]
    valid_item = {"id": "1", "snippet": {"title": "Music", "assignable": True}}
    item_with_extra_fields = {
        "id": 2,
        "snippet": {"title": " é ", "other": {"a": [1]}},
        "etag": "x",
    }
    json_payloads = [
        to_category_json_bytes(valid_item, item_with_extra_fields, valid_item),
        to_category_json_bytes(
            {"id": -(2**31), "snippet": {"title": None, "assignable": None}}
        ),
        to_category_json_bytes(),
        *[
            to_category_json_bytes(valid_item, valid_item | {"id": invalid})
            for invalid in ("abc", "", "1.5", 2**31, None, [1])
        ],
        *[
            to_category_json_bytes(valid_item | {"snippet": invalid}, valid_item)
            for invalid in ({}, None, "title", ["title"])
        ],
        to_category_json_bytes(valid_item, None),
        to_category_json_bytes(valid_item, 5),
        to_category_json_bytes(valid_item)[:-3],
        to_category_json_bytes(valid_item) + b" x",
        to_category_json_bytes(valid_item).replace(b"Music", b"\xff"),
        b"\xef\xbb\xbf" + to_category_json_bytes(valid_item),
        b"[" + to_category_json_bytes(valid_item) + b"]",
        b'{"items": {}}',
        b'{"items": null}',
        b'{"Items": []}',
        b"",
    ]
    files = [("USvideos.csv", content, run) for run, content in enumerate(csv_payloads)]
    files += [
        ("US_category_id.json", json_payloads[0], run)
        for run in range(len(csv_payloads))
    ]
    files += [
        ("GB_category_id.json", content, run)
        for run, content in enumerate(json_payloads)
    ]
    files += [
        ("GBvideos.csv", csv_payloads[0], 5),
        ("CAvideos.csv", csv_payloads[-1], 5),
    ]
    unrecognized_names = [
        "usvideos.csv",
        "BRvideos.csv",
        "USvideos.CSV",
        "videosUSvideos.csv",
    ]
    unrecognized_names += [".csv", "_.json", "US.json", "a"]
    files += [(name, csv_payloads[0], 99) for name in unrecognized_names]
    return [make_staged_file(file_id, *file) for file_id, file in enumerate(files)]
