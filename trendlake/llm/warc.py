"""Write pages as WARC captures and assemble captures from WARC records.

A capture consists of a response or revisit record, the request that produced it, and any metadata.
Its records may span several files and are linked only by their ``WARC-Concurrent-To`` headers.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.llm.warc_files import TARGET_FILE_BYTES, fetch_payloads, write_records
from trendlake.operators.components import symmetrize_edges
from trendlake.operators.joins import lookup, union_all
from trendlake.scratch import materialize

_RESPONSE_RECORD_TYPES = ("response", "revisit", "resource")
_AUXILIARY_RECORD_TYPES = ("request", "metadata")

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def write_pages(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Write each page (``page_id``, ``url``, ``html``) as response, request and metadata records.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id stores the payload and the others become revisit records. Null ids sort lowest, and ties are
    broken by record id.

    Null html becomes an empty payload, a null url becomes ``about:blank``, and spaces and control
    characters in a url become ``%20``. Duplicate rows get the same record ids, so they are read
    back as one capture. Other columns are ignored, and empty input produces an empty directory.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    uri = F.regexp_replace(
        F.coalesce("url", F.lit("about:blank")), r"[\x00-\x20\x7F]", "%20"
    )
    date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    captures = pages.select(
        "page_id",
        uri.alias("uri"),
        F.lit(date).alias("date"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("content"),
    ).withColumn(
        "name", F.md5(F.to_json(F.struct("page_id", "uri", "date", "content")))
    )
    originals = (
        captures.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(F.struct("page_id", "name", "uri")).alias("original"),
            F.count("*").alias("n"),
        )
    )
    revisit_targets = materialize(originals.filter("n > 1").drop("n"), "originals")
    sorted_captures = lookup(
        captures, revisit_targets, ["content"]
    ).sortWithinPartitions("page_id", "name")
    response = F.when(
        F.col("original.name") != F.col("name"), _build_revisit_record()
    ).otherwise(_build_response_record())
    records = F.array(response, _build_request_record(), _build_metadata_record())
    write_records(
        sorted_captures.select(records.alias("records")), output_dir, file_bytes
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one nested row per capture: ``capture_id``, ``response``, ``request``, ``metadata``.

    Links are undirected and transitive. A record connected to several responses is assigned to the
    nearest, with ties broken by smallest id. If a capture has several requests, the one with the
    smallest id is the ``request`` and the rest are listed in ``other_requests``.

    Missing parts are null, and a request or metadata record with no linked response forms its own
    capture. ``metadata`` lists the ``name`` and ``value`` of each field. Duplicate records count
    once; records with no id or of other types are ignored.
    """
    record_type = F.col("record_type")
    valid_records = records.filter(
        record_type.isin(*_RESPONSE_RECORD_TYPES, *_AUXILIARY_RECORD_TYPES)
        & F.isnotnull("record_id")
    )
    records = materialize(valid_records, "warc-records")

    def struct_for_types(record_types: tuple[str, ...], *columns: str) -> Column:
        return F.when(record_type.isin(*record_types), F.struct("record_id", *columns))

    header_cols = ["record_type", "target_uri", "date", "refers_to", "http_head"]
    payload_cols = ["declared_digest", "payload_digest", "payload_bytes", "payload"]
    payload_cols += ["place"] if "place" in records.columns else []
    metadata_blocks = F.array_distinct(
        F.sort_array(F.collect_set(struct_for_types(("metadata",), "text")))
    )["text"]
    requests = F.sort_array(
        F.collect_set(
            struct_for_types(("request",), "target_uri", "http_head", "payload")
        )
    )
    return (
        records.join(_assign_capture_ids(records), "record_id", "left")
        .withColumn("text", F.make_valid_utf8(F.col("payload").cast("string")))
        .groupBy(F.coalesce("capture_id", "record_id").alias("capture_id"))
        .agg(
            F.min(
                struct_for_types(_RESPONSE_RECORD_TYPES, *header_cols, *payload_cols)
            ).alias("response"),
            F.get(requests, 0).alias("request"),
            F.array_except(requests, F.slice(requests, 1, 1)).alias("other_requests"),
            _parse_metadata_fields(F.array_join(metadata_blocks, "\n")).alias(
                "metadata"
            ),
        )
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add an ``original`` column with the ``response`` and ``metadata`` each revisit refers to.

    The column is null for other captures and for revisits whose original is not in ``captures``.
    """
    captures = materialize(captures, "captures")
    with_target = captures.withColumn("target", F.col("response.refers_to"))
    revisits = with_target.filter("target IS NOT NULL")
    originals = captures.select(
        F.col("capture_id").alias("target"),
        F.struct("response", "metadata").alias("original"),
    ).join(revisits.select("target").distinct(), "target", "left_semi")
    resolved = lookup(revisits, materialize(originals, "originals"), ["target"])
    return union_all(with_target.filter("target IS NULL"), resolved).drop("target")


def drop_response_payloads(records: DataFrame) -> DataFrame:
    """Null out response payloads so that capture assembly does not materialize or shuffle them."""
    is_response = F.col("record_type").isin(*_RESPONSE_RECORD_TYPES)
    return records.withColumns(
        {
            "payload": F.when(~is_response, F.col("payload")),
            "place": F.when(is_response, F.col("place")),
        }
    )


def with_response_payloads(captures: DataFrame) -> DataFrame:
    """Load the payload of each ``response`` from the archives and drop its ``place`` field."""
    response = (
        F.col("response").withField("payload", F.col("payload")).dropFields("place")
    )
    with_payloads = fetch_payloads(captures, F.col("response.place"))
    return with_payloads.withColumn("response", response).drop("payload")


def get_metadata_value(metadata: Column | str, name: str) -> Column:
    """Return the first value of the field ``name`` in a capture's metadata, or null if absent."""
    return F.get(F.filter(metadata, lambda field: field["name"] == name), 0)["value"]


def _assign_capture_ids(records: DataFrame) -> DataFrame:
    """Assign a ``capture_id`` to each request and metadata record reachable from a response.

    Runs a breadth-first search over the record links, starting from all responses at once.
    """
    edges = symmetrize_edges(
        records.select("record_id", F.explode("concurrent_to")).toDF("a", "b")
    )
    response_ids = (
        records.filter(F.col("record_type").isin(*_RESPONSE_RECORD_TYPES))
        .select("record_id")
        .distinct()
    )
    search_edges = edges.join(response_ids.toDF("b"), "b", "left_anti")
    sources = response_ids.selectExpr("record_id AS a", "true AS from_answer")
    search_edges = materialize(search_edges.join(sources, "a", "left"), "warc-links")

    def select_min_capture_id(candidates: DataFrame) -> DataFrame:
        return (
            candidates.groupBy("b")
            .agg(F.min("capture_id"))
            .toDF("record_id", "capture_id")
        )

    frontier = select_min_capture_id(
        search_edges.filter("from_answer").withColumnRenamed("a", "capture_id")
    )
    pending_edges = search_edges.filter("from_answer IS NULL").select("a", "b")
    visited = [frontier]
    while not (pending_edges.isEmpty() or frontier.isEmpty()):
        # Drop edges into visited records so that each stays assigned to its nearest response.
        pending_edges = pending_edges.join(
            frontier.selectExpr("record_id AS b"), "b", "left_anti"
        )
        pending_edges = materialize(pending_edges, "warc-links")
        candidates = frontier.withColumnRenamed("record_id", "a").join(
            pending_edges, "a"
        )
        frontier = materialize(select_min_capture_id(candidates), "warc-members")
        visited.append(frontier)
    return union_all(*visited)


def _parse_metadata_fields(text: Column) -> Column:
    """Parse the ``name: value`` lines of a metadata block into an array of structs."""
    field_pattern = F.lit(r"(?m)^([^:\s]+):[ \t]*(.*)$")
    names, values = (
        F.regexp_extract_all(text, field_pattern, group) for group in (1, 2)
    )
    return F.zip_with(
        names, values, lambda x, y: F.struct(x.alias("name"), y.alias("value"))
    )


def _build_response_record() -> Column:
    block = F.concat(_build_http_response_head(), "payload")
    headers = {"WARC-Payload-Digest": _payload_digest()}
    return _serialize_record(
        "response", "answer", "application/http; msgtype=response", headers, block
    )


def _build_revisit_record() -> Column:
    headers = {
        "WARC-Payload-Digest": _payload_digest(),
        "WARC-Profile": F.lit(_REVISIT_PROFILE),
        "WARC-Refers-To": _record_id("answer", "original.name"),
        "WARC-Refers-To-Target-URI": F.col("original.uri"),
        "WARC-Refers-To-Date": F.col("date"),
    }
    block = _build_http_response_head()
    return _serialize_record(
        "revisit", "answer", "application/http; msgtype=response", headers, block
    )


def _build_request_record() -> Column:
    url_pattern = r"^[^:/?#]+://(?:[^/?#]*@)?([^/?#]*)/?([^#]*)"
    host, target = (F.regexp_extract("uri", url_pattern, group) for group in (1, 2))
    block = _serialize_header_block(
        F.concat(F.lit("GET /"), target, F.lit(" HTTP/1.1")), {"Host": host}
    )
    headers = {"WARC-Concurrent-To": _record_id("answer")}
    return _serialize_record(
        "request", "request", "application/http; msgtype=request", headers, block
    )


def _build_metadata_record() -> Column:
    field = F.concat(F.lit("page-id: "), F.col("page_id").cast("string"), F.lit("\r\n"))
    block = F.coalesce(field, F.lit("")).cast("binary")
    headers = {"WARC-Concurrent-To": _record_id("answer")}
    return _serialize_record(
        "metadata", "metadata", "application/warc-fields", headers, block
    )


def _serialize_record(
    record_type: str,
    role: str,
    content_type: str,
    headers: dict[str, Column],
    block: Column,
) -> Column:
    """Serialize a complete WARC record to bytes."""
    all_headers = {
        "WARC-Type": F.lit(record_type),
        "WARC-Record-ID": _record_id(role),
        "WARC-Date": F.col("date"),
        "WARC-Target-URI": F.col("uri"),
        **headers,
        "Content-Type": F.lit(content_type),
        "Content-Length": F.length(block),
    }
    return F.concat(
        _serialize_header_block(F.lit("WARC/1.1"), all_headers),
        block,
        F.lit(b"\r\n\r\n"),
    )


def _build_http_response_head() -> Column:
    headers = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.length("payload"),
    }
    return _serialize_header_block(F.lit("HTTP/1.1 200 OK"), headers)


def _serialize_header_block(start_line: Column, headers: dict[str, Column]) -> Column:
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in headers.items()
    ]
    return F.concat_ws("\r\n", start_line, *lines, F.lit("\r\n")).cast("binary")


def _record_id(role: str, capture_name_col: str = "name") -> Column:
    """Build a deterministic, name-based UUID so that record ids are stable across task retries."""
    hex_digest = F.md5(F.concat(F.lit(role), capture_name_col))
    uuid_pattern = r"^(.{8})(.{4}).(.{3}).(.{3})(.{12})$"
    return F.regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _payload_digest() -> Column:
    """Return the ``sha1:``-prefixed base32 digest, encoding each 10 hex digits as 8 characters."""
    hex_chunks = F.regexp_extract_all(F.sha1("payload"), F.lit(".{10}"), 0)
    base32_digits = F.array_join(
        F.transform(hex_chunks, lambda chunk: F.lpad(F.conv(chunk, 16, 32), 8, "0")), ""
    )
    return F.concat(
        F.lit("sha1:"), F.translate(base32_digits, _BASE32_DIGITS, _BASE32_ALPHABET)
    )
