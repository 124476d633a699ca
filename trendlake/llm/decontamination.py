"""Detect and remove training documents that contain benchmark text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.llm.documents import document_identity, join_on_identity
from trendlake.llm.phrase_index import PhraseIndex
from trendlake.scratch import scratch_path


def measure_contamination(
    index: PhraseIndex, benchmark: DataFrame, width: int = 10, slop: int = 2
) -> DataFrame:
    """Measure each indexed document's overlap with the ``benchmark`` (``item_id``, ``text``).

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words covered by an exact match of a ``width``-word
    benchmark n-gram), ``contaminated``, the sorted ``item_ids`` of those n-grams, the
    ``near_item_ids`` that match only with up to ``slop`` words inserted, and all ``matches``.

    Null and empty texts have no words and are never contaminated, and an empty benchmark matches
    nothing. Long texts are not truncated. Null ids are treated like any other id. Duplicate
    documents each get a row, while duplicate benchmark items count once. Other columns are ignored.
    """
    exact_matches = F.filter("matches", lambda match: match["exact"])
    item_ids = F.array_distinct(exact_matches["item_id"])
    return index.search(benchmark, width, slop).select(
        "doc_id",
        "n_words",
        _count_covered_words(exact_matches).alias("n_hit"),
        (F.size(exact_matches) > 0).alias("contaminated"),
        F.array_sort(item_ids).alias("item_ids"),
        F.array_sort(F.array_except("matches.item_id", item_ids)).alias(
            "near_item_ids"
        ),
        "matches",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, width: int = 10
) -> DataFrame:
    """Drop documents that contain an exact benchmark n-gram, preserving all columns."""
    index = PhraseIndex.build(
        docs, scratch_path(docs.sparkSession, "phrase-index"), document_identity()
    )
    contaminated = measure_contamination(index, benchmark, width, slop=0).filter(
        "contaminated"
    )
    return join_on_identity(
        docs, contaminated.select("doc_id").toDF("identity").distinct(), "left_anti"
    )


def _count_covered_words(spans: Column) -> Column:
    """Count the words in the union of ``spans``, which must be sorted by start."""

    def make_accumulator(covered: Column, max_end: Column) -> Column:
        return F.struct(covered.cast("long").alias("covered"), max_end.alias("reach"))

    def add_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reach"], span["end"])
        newly_covered = max_end - F.greatest(acc["reach"], span["start"])
        return make_accumulator(acc["covered"] + newly_covered, max_end)

    return F.aggregate(spans, make_accumulator(F.lit(0), F.lit(0)), add_span)["covered"]
