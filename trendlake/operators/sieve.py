"""Pre-filter join input with a Bloom filter to avoid shuffling rows that cannot match."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.scratch import materialize
from trendlake.session import get_broadcast_threshold

_BYTES_PER_WORD = 16
_MIN_WORDS = 64
_BLOOM_MASK_SQL = " | ".join(
    f"shiftleft(1L, int((_hash >> {shift}) & 63))" for shift in (40, 46, 52)
)


class BloomSplit(NamedTuple):
    """Rows that may have a match (``candidates``) and rows that definitely do not (``others``)."""

    candidates: DataFrame
    others: DataFrame


def split_by_bloom_filter(
    probe_df: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> BloomSplit:
    """Split ``probe_df`` using a Bloom filter built from the join keys of ``build_df``.

    ``probe_df`` should be a scan and ``build_df`` a materialized table. Key matching is null-safe.
    The filter is always small enough to broadcast. More keys only raise the false positive rate,
    and the candidates need an exact join in any case.
    """
    num_words = max(
        get_broadcast_threshold(build_df.sparkSession) // _BYTES_PER_WORD, _MIN_WORDS
    )
    # Cast the keys to a common type so that equal values hash the same on both sides.
    key_schema = probe_df.select(*keys).union(build_df.select(*keys)).schema
    key_hash = F.xxhash64(
        *(F.col(field.name).cast(field.dataType) for field in key_schema)
    )
    bloom_columns = {
        "_word": F.pmod("_hash", F.lit(num_words)),
        "_bits": F.expr(_BLOOM_MASK_SQL),
    }

    def with_bloom_columns(df: DataFrame) -> DataFrame:
        return df.withColumn("_hash", key_hash).withColumns(bloom_columns)

    bloom_df = (
        with_bloom_columns(build_df)
        .groupBy("_word")
        .agg(F.bit_or("_bits").alias("_set"))
    )
    joined_df = with_bloom_columns(probe_df).join(
        F.broadcast(materialize(bloom_df, "sieve")), "_word", "left"
    )
    might_match = F.expr("(_set & _bits) <=> _bits")
    return BloomSplit(
        *(
            joined_df.filter(cond).select(*probe_df.columns)
            for cond in (might_match, ~might_match)
        )
    )
