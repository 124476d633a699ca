"""Removal of repeated runs of lines across a corpus, with built-in functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.llm.documents import document_identity, join_on_identity
from trendlake.operators.joins import lookup
from trendlake.scratch import materialize

_SPANS_SCHEMA = "array<struct<start: int, end: int>>"
_WINDOW_HASH_COLUMNS = ["high", "low"]
_WHITE_SPACE = " \t\r\f\v"


def dedup_lines(docs: DataFrame, width: int = 3) -> DataFrame:
    """Remove every later occurrence of ``width`` consecutive lines, within or across documents.

    Lines end at LF. Windows overlap, skip blank lines, ignore white space at the ends of a line
    and are compared by 128-bit hash. The occurrence with the least ``doc_id`` and then the earliest
    position is the first. Returns each input row's ``doc_id``, remaining ``text``, ``n_lines``,
    ``n_removed``, and the ``removed`` spans of lines (from 0, end exclusive).

    A null text stays null and has no lines; a text with fewer lines than a window is unchanged;
    long texts are used whole. A null id comes last, and the repeats of a row are one document with
    one result. Other columns are ignored.
    """
    removed = _with_removed_spans(docs, width)
    spans = F.col("removed")
    return removed.select(
        "row.doc_id",
        _remove_spans(F.col("row.text"), spans).alias("text"),
        F.coalesce(F.array_size(_split_lines(F.col("row.text"))), F.lit(0)).alias(
            "n_lines"
        ),
        F.aggregate(spans, F.lit(0), lambda n, span: n + span.end - span.start).alias(
            "n_removed"
        ),
        spans,
    )


def drop_repeated_lines(docs: DataFrame, width: int = 3) -> DataFrame:
    """The documents with the texts that :func:`dedup_lines` leaves, and all their other columns.

    A document that loses lines and keeps nothing but white space goes; one that came empty stays.
    """
    changed = F.size("removed") > 0
    rewritten = _with_removed_spans(docs, width).select(
        F.col("row").withField(
            "text", _remove_spans(F.col("row.text"), F.col("removed"))
        ),
        changed,
    )
    has_content = F.col("row.text").rlike(r"\S")
    return (
        rewritten.toDF("row", "changed")
        .filter(~F.col("changed") | has_content)
        .select("row.*")
    )


def _with_removed_spans(docs: DataFrame, width: int) -> DataFrame:
    """Each whole input ``row`` with the spans of lines to be ``removed`` from it."""
    if width < 1:
        raise ValueError("A window needs at least one line")
    windows = materialize(_hash_line_windows(docs, width), "line-windows")
    place = F.struct("identity", "start")
    seen = windows.groupBy(*_WINDOW_HASH_COLUMNS).agg(
        F.min(place).alias("first"), F.count("*").alias("n")
    )
    firsts = materialize(seen.filter("n > 1").drop("n"), "repeated-windows")
    covered = (
        lookup(windows, firsts, _WINDOW_HASH_COLUMNS, "inner")
        .filter(place != F.col("first"))
        .groupBy("identity")
        .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("windows"))
        .select("identity", _merge_windows(F.col("windows")).alias("removed"))
    )
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "text")
    return join_on_identity(rows, covered, "left").select(
        "row", F.coalesce("removed", F.array().cast(_SPANS_SCHEMA)).alias("removed")
    )


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def _hash_line_windows(docs: DataFrame, width: int) -> DataFrame:
    """The hash and the span of lines of every window."""

    def numbered(line: Column, number: Column) -> Column:
        return F.struct(
            number.alias("number"), F.btrim(line, F.lit(_WHITE_SPACE)).alias("content")
        )

    def window(first: Column) -> Column:
        lines = [F.col("lines")[first + step] for step in range(width)]
        contents = [line["content"] for line in lines]
        return F.struct(
            *(
                F.xxhash64(F.lit(half), *contents).alias(half)
                for half in _WINDOW_HASH_COLUMNS
            ),
            lines[0]["number"].alias("start"),
            (lines[-1]["number"] + 1).alias("end"),
        )

    lines = F.filter(
        F.transform(_split_lines(F.col("text")), numbered), lambda x: x["content"] != ""
    )
    last = F.size("lines") - width
    windows = F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), window))
    split = docs.select(document_identity().alias("identity"), lines.alias("lines"))
    return split.select("identity", F.inline(windows))


def _merge_windows(windows: Column) -> Column:
    """Sorted windows as the fewest spans that cover the same lines."""

    def is_apart(earlier: Column, later: Column) -> Column:
        return F.coalesce(earlier["end"] < later["start"], F.lit(True))

    opening = F.filter(
        windows, lambda window, i: is_apart(F.get(windows, i - 1), window)
    )
    closing = F.filter(
        windows, lambda window, i: is_apart(window, F.get(windows, i + 1))
    )
    return F.zip_with(
        opening,
        closing,
        lambda a, b: F.struct(a["start"].alias("start"), b["end"].alias("end")),
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """The text without these spans, in time linear in its lines however many spans there are."""

    def verdicts(span: Column, index: Column) -> Column:
        kept = span["start"] - F.coalesce(F.get(spans, index - 1)["end"], F.lit(0))
        gone = span["end"] - span["start"]
        return F.concat(
            F.array_repeat(F.lit(False), kept), F.array_repeat(F.lit(True), gone)
        )

    goes = F.flatten(F.transform(spans, verdicts))
    kept = F.zip_with(
        _split_lines(text), goes, lambda line, gone: F.when(gone, None).otherwise(line)
    )
    return F.when(F.size(spans) > 0, F.array_join(kept, "\n")).otherwise(text)
