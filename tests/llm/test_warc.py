"""Tests for round-tripping pages through WARC files and assembling other crawlers' records."""

import base64
import gzip
import hashlib
from datetime import UTC, datetime

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, records, read_table_rows
from tests.support.compare import assert_same_rows
from tests.support.frames import make_df
from trendlake.llm.queries import archived_pages
from trendlake.llm.warc import (
    assemble_captures,
    resolve_revisits,
    with_response_payloads,
    drop_response_payloads,
    write_pages,
)
from trendlake.llm.warc_files import read_records

PAGES_SCHEMA = "page_id long, url string, html string, payload string, name string"
CAPTURED_AT = datetime(2024, 3, 1, 12, tzinfo=UTC)

# A synthetic page and URL that mimic WARC record framing.
RECORD_INJECTION_PAGE = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 1\r\n\r\n"
)
HEADER_INJECTION_URL = "http://a.example/é x\r\nWARC-Type: revisit"


def make_pages_df(spark, rows):
    return make_df(spark, PAGES_SCHEMA, [(*row, "extra", "extra") for row in rows])


def expected_rows(rows) -> list[tuple]:
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    original_ids = {
        payload: page_id
        for page_id, payload in sorted(payloads, key=lambda x: x[0] or -1)
    }
    return [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if original_ids[payload] == page_id
            else ("revisit", original_ids[payload])
        )
        for page_id, payload in payloads
    ]


def record(
    record_type: str, record_id: str, *concurrent_ids: str, block: bytes = b""
) -> bytes:
    content_type = "application/http" if block.startswith(b"HTTP/") else "text/plain"
    link_headers = "".join(
        f"WARC-Concurrent-To: <{concurrent_id}>\r\n" for concurrent_id in concurrent_ids
    )
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Record-ID:\r\n <{record_id}>\r\n{link_headers}"
    header += f"Content-Type: {content_type}\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def test_archived_pages_handles_sample_and_edge_case_pages(
    spark, either_size, sample_dir, tmp_path
):
    edge_cases = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        RECORD_INJECTION_PAGE,
        *["hot"] * 100,
    ]
    rows = [
        (row["page_id"], row["url"], row["html"])
        for row in read_table_rows(sample_dir, "pages")
    ]
    rows += [
        (1000 + n, (None, HEADER_INJECTION_URL, "")[n % 3], html)
        for n, html in enumerate(edge_cases)
    ]
    rows += [(None, None, "hot"), (None, None, "alone")]
    make_pages_df(spark, rows + rows[-5:]).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert_same_rows(
        archived_pages(spark, str(tmp_path)).drop("capture"), expected_rows(rows)
    )


def test_archived_pages_returns_payload_for_every_page(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "large " * 500_000, RECORD_INJECTION_PAGE, "word"]
    rows = [(page_id, "u", html) for page_id, html in enumerate(texts)]
    make_pages_df(spark, rows).write.parquet(str(tmp_path / "pages.parquet"))
    pages_by_id = collect_by_id(archived_pages(spark, str(tmp_path)), "page_id")
    for page_id, html in enumerate(texts):
        original = pages_by_id.get(
            pages_by_id[page_id]["refers_to"], pages_by_id[page_id]
        )
        assert original["capture"]["response"]["payload"] == (html or "").encode()
        assert pages_by_id[page_id]["capture"]["request"]["payload"] == b""


def test_response_payloads_can_be_loaded_after_assembly(spark, tmp_path):
    duplicate_response = record("response", "r1", block=b"HTTP/1.1 200 OK\r\n\r\none")
    gzip_records = [
        record("request", "lost"),
        record("resource", "r2", block=b"two"),
        duplicate_response,
    ]
    (tmp_path / "first.warc").write_bytes(
        record("request", "q1", "r1", block=b"form") + duplicate_response
    )
    (tmp_path / "odd name %41.warc.gz").write_bytes(
        gzip.compress(b"".join(gzip_records))
    )
    captures_df = assemble_captures(
        drop_response_payloads(read_records(spark, str(tmp_path)))
    )
    payload_exprs = [
        "string(response.payload) AS body",
        "string(request.payload) AS sent",
    ]
    assert_same_rows(
        with_response_payloads(captures_df).selectExpr("capture_id", *payload_exprs),
        [("<r1>", "one", "form"), ("<r2>", "two", None), ("<lost>", None, "")],
    )


def test_payloads_and_requests_round_trip_across_multiple_files(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS[1:], RECORD_INJECTION_PAGE, "word"]
    rows = [
        (page_id, f"http://a.example/{page_id}?q#top", html)
        for page_id, html in enumerate(texts)
    ]
    output_dir = tmp_path / "odd name %41"
    write_pages(
        make_pages_df(spark, rows).coalesce(2),
        str(output_dir),
        CAPTURED_AT,
        file_bytes=1,
    )
    version_lines = [
        gzip.decompress(file.read_bytes())[:10] for file in output_dir.iterdir()
    ]
    assert version_lines == [b"WARC/1.1\r\n"] * len(texts)

    captures = records(
        resolve_revisits(assemble_captures(read_records(spark, str(output_dir))))
    )
    assert len(captures) == len(texts)
    for capture in captures:
        page_id = int(capture["metadata"][0]["value"])
        original_response = (capture["original"] or capture)["response"]
        assert original_response["payload"].decode() == texts[page_id]
        assert (
            capture["response"]["declared_digest"]
            == f"sha1:{original_response['payload_digest']}"
        )
        assert capture["response"]["date"] == "2024-03-01T12:00:00Z"
        assert (
            capture["request"]["http_head"]
            == f"GET /{page_id}?q HTTP/1.1\r\nHost: a.example"
        )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "éa"), (4, "u", "éa")]
    write_pages(
        make_pages_df(spark, rows), str(tmp_path), CAPTURED_AT, min_revisit_bytes=3
    )
    assert (
        read_records(spark, str(tmp_path)).filter("record_type = 'revisit'").count()
        == 1
    )
    with pytest.raises(FileExistsError):
        write_pages(make_pages_df(spark, rows), str(tmp_path), CAPTURED_AT)


def test_resolves_links_in_both_directions_and_across_files(spark, tmp_path):
    first_file_records = [
        record("warcinfo", "info"),
        record("request", "q1"),
        record("metadata", "m1", "q1", block=b"via: start\r\n"),
        record("response", "r2"),
        record("request", "lost", "missing"),
    ]
    second_file_records = [
        record("response", "r1", "q1"),
        record("metadata", "m2", "r1", "q1", block=b"outlink: a\r\noutlink: b\r\n"),
        *[record("request", "q2", "r2")] * 2,
        record("response", "r3", "r2"),
    ]
    (tmp_path / "first.warc").write_bytes(b"".join(first_file_records))
    (tmp_path / "second.warc.gz").write_bytes(
        b"".join(map(gzip.compress, second_file_records))
    )
    captures_df = assemble_captures(read_records(spark, str(tmp_path)))
    assert_same_rows(
        captures_df.selectExpr(
            "response.record_id AS a", "request.record_id", "metadata.value"
        ),
        [
            ("<r1>", "<q1>", ["start", "a", "b"]),
            ("<r2>", "<q2>", []),
            ("<r3>", None, []),
            (None, "<lost>", []),
        ],
    )
    assert collect_by_id(captures_df, "capture_id")["<r3>"]["request"] is None


def test_link_chains_resolve_to_nearest_response(spark, tmp_path):
    def make_chain(*record_ids: str) -> list[bytes]:
        return [
            record(
                "metadata",
                record_id,
                prev_id,
                next_id,
                block=f"name: {record_id}".encode(),
            )
            for prev_id, record_id, next_id in zip(
                record_ids, record_ids[1:], record_ids[2:], strict=False
            )
        ]

    linear_chain = make_chain("r2", *"abcdefg", "r1")
    cyclic_chain = make_chain("r3", *"vwxyz", "x")
    responses = [record("response", record_id) for record_id in ("r1", "r2", "r3")]
    orphan_requests = [record("request", "q1", "q2"), record("request", "q2", "q1")]
    (tmp_path / "chains.warc").write_bytes(
        b"".join(linear_chain + cyclic_chain + responses + orphan_requests)
    )
    captures_df = assemble_captures(read_records(spark, str(tmp_path)))
    assert_same_rows(
        captures_df.selectExpr("capture_id", "array_join(metadata.value, '') AS names"),
        [
            ("<r1>", "defg"),
            ("<r2>", "abc"),
            ("<r3>", "vwxyz"),
            ("<q1>", ""),
            ("<q2>", ""),
        ],
    )


def test_capture_keeps_all_distinct_requests(spark, tmp_path):
    requests = [
        record("request", record_id, "r", block=record_id.encode())
        for record_id in ("q3", "q1", "q2")
    ]
    (tmp_path / "retried.warc").write_bytes(
        b"".join([record("response", "r"), *requests * 2])
    )
    [capture] = records(assemble_captures(read_records(spark, str(tmp_path))))
    captured_requests = [capture["request"], *capture["other_requests"]]
    assert [request["payload"] for request in captured_requests] == [
        b"q1",
        b"q2",
        b"q3",
    ]


def test_truncated_file_raises_error(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        record("response", "r", block=b"0123456789")[:-8]
    )
    with pytest.raises(Exception, match="cut.warc: a block is cut short"):
        records(read_records(spark, str(tmp_path)))


def test_non_strict_read_continues_past_corrupt_files(spark, tmp_path):
    # The corruption is synthetic.
    last_record = record("response", "lost", block=b"0123456789")
    (tmp_path / "cut.warc").write_bytes(record("response", "before") + last_record[:-8])
    (tmp_path / "packed.warc.gz").write_bytes(gzip.compress(last_record)[:-30])
    (tmp_path / "whole.warc").write_bytes(record("response", "whole"))
    records_df = read_records(spark, str(tmp_path), strict=False).coalesce(1)
    captures_df = assemble_captures(records_df).select("capture_id")
    assert_same_rows(captures_df, [("<before>",), ("<whole>",)])
    truncation_error, gzip_error = sorted(
        row["damage"] for row in records(records_df) if row["damage"]
    )
    assert (
        "cut.warc: a block is cut short" in truncation_error
        and "packed.warc.gz" in gzip_error
    )


def test_decodes_chunked_transfer_encoding(spark, tmp_path):
    http_header = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: Chunked\r\n\r\n"
    chunked_body = (
        b"4\r\nab\r\n\r\nA;name=value\r\n0\r\n3456789\r\n0\r\nExpires: never\r\n\r\n"
    )
    expected_payloads = {
        http_header + chunked_body: b"ab\r\n0\r\n3456789",
        http_header + b"0\r\n\r\n": b"",
        http_header + b"<p>joined already": b"<p>joined already",
        http_header + b"ff\r\ncut short": b"ff\r\ncut short",
        b"HTTP/1.1 200 OK\r\nX-Transfer-Encoding: chunked\r\n\r\n"
        + chunked_body: chunked_body,
    }
    responses = [
        record("response", str(n), block=block)
        for n, block in enumerate(expected_payloads)
    ]
    (tmp_path / "chunked.warc").write_bytes(b"".join(responses))
    actual = [row["payload"] for row in records(read_records(spark, str(tmp_path)))]
    assert actual == list(expected_payloads.values())


def test_archived_pages_handles_empty_input(spark, tmp_path):
    make_pages_df(spark, []).write.parquet(str(tmp_path / "pages.parquet"))
    assert archived_pages(spark, str(tmp_path)).isEmpty()
