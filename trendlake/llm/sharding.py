"""Assign rows to shards using Maglev consistent hashing.

Each shard has its own preference order over the slots of a prime-sized lookup table, and shards
take turns claiming their most preferred free slot (Eisenbud et al., "Maglev", 2016). Shards are
balanced to within one slot, and adding or removing one moves little more than that shard's rows.
"""

import hashlib
import heapq
import math
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.operators.pieces import chunk_groups
from trendlake.session import get_rows_per_task

# The lookup table is built on the driver and broadcast; this prime caps the cost of both.
MAX_SLOTS = 1_048_573


class ShardTable:
    """A lookup table whose ``owners`` maps ``slots`` slots to named, optionally weighted shards.

    The mapping depends only on the names and weights, not on their order. Using at least 100 slots
    per shard keeps both imbalance and unnecessary data movement around 1%.
    """

    def __init__(
        self, shards: Iterable[str] | Mapping[str, float], slots: int = 65_537
    ):
        weights = (
            dict(shards) if isinstance(shards, Mapping) else dict.fromkeys(shards, 1.0)
        )
        if not weights or min(weights.values()) <= 0:
            raise ValueError("There must be shards, and their weights must be positive")
        if not len(weights) <= slots <= MAX_SLOTS or not _is_prime(slots):
            raise ValueError(
                f"slots must be a prime from the number of shards to {MAX_SLOTS}"
            )
        self.owners = _assign_slots(weights, slots)

    def slot(self, key: str) -> Column:
        """Hash the ``key`` column to a slot, casting it to string so that its type can change."""
        return F.pmod(
            F.xxhash64(F.col(key).cast("string")), F.lit(len(self.owners))
        ).cast("int")

    def place(self, df: DataFrame, key: str = "doc_id") -> DataFrame:
        """Add ``slot`` and ``shard`` columns without a shuffle, replacing any existing ones.

        Only the key is read, so texts may be null, empty or of any length. Rows with equal keys,
        including duplicate rows and null keys, go to the same shard. Empty input gives empty output.
        """
        slots = pa.array(range(len(self.owners)), pa.int32())
        lookup_df = df.sparkSession.createDataFrame(
            pa.table({"slot": slots, "shard": self.owners})
        )
        slotted_df = df.withColumn("slot", self.slot(key)).drop("shard")
        sharded_df = slotted_df.join(
            F.broadcast(lookup_df), slotted_df["slot"] == lookup_df["slot"], "left"
        )
        return sharded_df.drop(lookup_df["slot"])

    def write(self, df: DataFrame, path: str, key: str = "doc_id") -> None:
        """Write scanned rows to a new directory partitioned by ``shard``, splitting large shards."""
        sharded_df = (
            self.place(df, key).drop("slot").select(F.struct("*").alias("row"), "shard")
        )
        chunked_df = chunk_groups(
            sharded_df, ["shard"], get_rows_per_task(df.sparkSession)
        )
        chunked_df.select("row.*").write.partitionBy("shard").parquet(path)


def _assign_slots(weights: Mapping[str, float], n_slots: int) -> list[str]:
    owners: dict[int, str] = {}
    preferences = {shard: _slot_permutation(shard, n_slots) for shard in weights}
    turn_heap = sorted((1 / weight, shard, 1) for shard, weight in weights.items())
    while len(owners) < n_slots:
        _, shard, turn = turn_heap[0]
        owners[next(slot for slot in preferences[shard] if slot not in owners)] = shard
        heapq.heapreplace(turn_heap, ((turn + 1) / weights[shard], shard, turn + 1))
    return [owners[slot] for slot in range(n_slots)]


def _slot_permutation(shard: str, n_slots: int) -> Iterator[int]:
    """Yield each slot once in preference order; ``n_slots`` is prime, so any stride visits all."""
    digest = hashlib.sha256(shard.encode()).digest()
    offset = int.from_bytes(digest[:16]) % n_slots
    stride = int.from_bytes(digest[16:]) % (n_slots - 1) + 1
    return ((offset + rank * stride) % n_slots for rank in range(n_slots))


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % factor for factor in range(2, math.isqrt(number) + 1)
    )
