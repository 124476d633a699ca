"""Document fingerprints from closed syncmers, with built-in functions only.

A run of ``k`` symbols is a closed syncmer if the least of its runs of ``s`` symbols, in hash order,
is the first or the last (Edgar, 2021). That depends on the k-mer alone, so a passage has the same
anchors wherever it stands, and every passage of ``2k - s - 1`` symbols has one.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.operators.joins import lookup
from trendlake.scratch import materialize

# What a symbol is. Scripts without spaces, from the CJK radicals on, count character by character.
WORD_PATTERN = r"[^\s\u2E80-\u9FFF]{1,32}|\S"
CHARACTER_PATTERN = r"(?s)."

_ANCHORS_SCHEMA = "array<struct<position: int, hash: bigint>>"


@dataclass(frozen=True)
class Syncmers:
    """A way to choose anchors: k-mers and s-mers of the matches of the pattern ``symbol``."""

    k: int = 5
    s: int = 2
    symbol: str = WORD_PATTERN

    def __post_init__(self):
        if not 0 < self.s < self.k:
            raise ValueError("s must be positive and less than k")

    def anchors(self, text: Column | str) -> Column:
        """The ``position`` (in symbols, from 0) and ``hash`` of a whole text's closed syncmers.

        A tie for the least s-mer counts if an edge is part of it. A text too short to have a
        syncmer is one anchor as a whole, and a null text or one without symbols has none.
        """
        symbols = F.regexp_extract_all(
            F.coalesce(text, F.lit("")), F.lit(self.symbol), 0
        )
        return _let(
            F.transform(symbols, lambda symbol: F.xxhash64(symbol)), self._anchors_of
        )

    def fingerprint(self, text: Column | str) -> Column:
        """The distinct anchors of a text in order, as comma-joined 32-bit hexadecimal numbers.

        It reads no other column or row, so repeated rows and equal texts get equal fingerprints.
        That of a null or empty text is empty.
        """
        hashes = F.transform(
            self.anchors(text)["hash"], lambda x: F.shiftrightunsigned(x, 32)
        )
        return F.array_join(
            F.transform(F.array_distinct(hashes), lambda x: F.hex(x)), ","
        )

    def copied_passages(self, docs: DataFrame, min_anchors: int = 5) -> DataFrame:
        """The passages of each document that an earlier one has too, found by anchor position.

        Each anchor is matched with its first occurrence only, so copies never meet in pairs.
        Matches at a constant offset and close together form a passage: ``doc_id``, ``start`` and
        ``end`` in symbols, ``source_id``, ``source_start`` and ``n_anchors``. Rows without an id
        are left out, and repeated rows count once.
        """
        anchors = docs.filter("doc_id IS NOT NULL").select(
            "doc_id", F.inline(self.anchors("text"))
        )
        anchors = materialize(anchors, "anchors")
        firsts = anchors.groupBy("hash").agg(
            F.min(F.struct("doc_id", "position")).alias("first"),
            F.max("doc_id").alias("last_id"),
        )
        firsts = materialize(
            firsts.filter("first.doc_id != last_id").drop("last_id"), "firsts"
        )
        matches = lookup(anchors, firsts, ["hash"], "inner").selectExpr(
            "doc_id",
            "position",
            "first.doc_id AS source_id",
            "position - first.position AS offset",
        )
        diagonal = ["doc_id", "source_id", "offset"]
        along = Window.partitionBy(*diagonal).orderBy("position")
        after_gap = F.col("position") - F.lag("position").over(along) > 2 * self.k
        return (
            matches.filter("doc_id != source_id")
            .withColumn("after_gap", after_gap)
            .withColumn("passage", F.count_if("after_gap").over(along))
            .groupBy(*diagonal, "passage")
            .agg(
                F.min("position").alias("start"),
                (F.max("position") + self.k).alias("end"),
                F.count_distinct("position").alias("n_anchors"),
            )
            .filter(F.col("n_anchors") >= min_anchors)
            .withColumn("source_start", F.col("start") - F.col("offset"))
            .select("doc_id", "start", "end", "source_id", "source_start", "n_anchors")
        )

    def _anchors_of(self, symbols: Column) -> Column:
        def run_hash(start: Column, length: int) -> Column:
            return F.xxhash64(*(symbols[start + step] for step in range(length)))

        def starts(length: int) -> Column:
            return F.sequence(F.lit(0), F.size(symbols) - length)

        def closed(s_mers: Column) -> Column:
            def is_closed(start: Column) -> Column:
                first, *inner, last = (
                    s_mers[start + step] for step in range(self.k - self.s + 1)
                )
                return F.least(first, last) == F.least(first, last, *inner)

            return F.filter(starts(self.k), is_closed)

        def or_whole_text(chosen: Column) -> Column:
            anchors = F.transform(
                chosen, lambda start: F.struct(start, run_hash(start, self.k))
            )
            whole = F.array(F.struct(F.lit(0), F.xxhash64(symbols)))
            return (
                F.when(F.size(chosen) > 0, anchors.cast(_ANCHORS_SCHEMA))
                .when(F.size(symbols) > 0, whole.cast(_ANCHORS_SCHEMA))
                .otherwise(F.array().cast(_ANCHORS_SCHEMA))
            )

        s_mers = F.transform(starts(self.s), lambda start: run_hash(start, self.s))
        return _let(
            F.when(F.size(symbols) >= self.k, _let(s_mers, closed)), or_whole_text
        )


def fingerprint_similarity(fingerprint: Column | str, other: Column | str) -> Column:
    """The share of their anchors that two fingerprints have in common; 1 if both are empty."""
    ours = F.split(fingerprint, ",")
    theirs = F.split(other, ",")
    common = F.size(F.array_intersect(ours, theirs))
    return common / (F.size(ours) + F.size(theirs) - common)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``body`` uses it inside its lambdas."""
    return F.transform(F.array(value), body)[0]
