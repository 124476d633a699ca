"""Set similarity search, partitioned into bounded-size tiles that each have their own R-tree.

Sets with the same anchor form a ``family``, and each family is assigned to a partition (``site``).
Small families share a single-tile site. A large family gets a dedicated site, salted into as many
tiles (``piece``) as it needs. Each set probes its own tile, and probes another only if they share
one of their rarest shingles, as all similar sets do (prefix filtering). Tasks return edge counts
and a spanning forest instead of the matching pairs.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.llm.count_tree import CountTree
from trendlake.operators.joins import lookup
from trendlake.operators.sizing import broadcast_if_small
from trendlake.scratch import materialize

# A set's weight is its shingle count plus the length of its count vector. Probe rows from other
# tiles (`is_guest`) are processed in batches (`shift`), one task per batch.
TILE_WEIGHT = 1 << 17
NUM_TOKEN_GROUPS = 128
_TILES_PER_SHIFT = 4

_HOST_KEY_COLUMNS = ["host_site", "host_piece"]


class Tiles:
    """Partition materialized vertices (``vertex``, ``copies``, ``weight``, ``family``) into tiles.

    ``sets`` holds each vertex's ``size`` and its ``shared`` shingles, rarest first. Members of a
    family already marked ``is_connected`` are not compared across that family's tiles.
    """

    def __init__(
        self, vertices: DataFrame, sets: DataFrame, percent: int, tile_weight: int
    ):
        self._percent = percent
        self._tile_weight = tile_weight
        load, family = F.col("load"), F.col("family")
        loads_df = vertices.groupBy(family, "is_connected").agg(
            F.sum("weight").alias("load")
        )
        loads_df = materialize(loads_df, "families")
        total_load, max_load = loads_df.agg(F.sum(load), F.max(load)).first()
        self.has_split_family = (max_load or 0) > tile_weight

        # Probe rows go to lower site ids and dedicated sites are negative, so a large family is
        # never replicated to a shared site.
        shared_site = F.pmod(
            F.xxhash64(family), F.lit(math.ceil((total_load or 1) / tile_weight))
        )
        dedicated_site = F.bitwise_not(F.shiftrightunsigned(F.xxhash64(family), 1))
        site = F.when(4 * load > tile_weight, dedicated_site).otherwise(shared_site)
        self._families = loads_df.withColumns(
            {"site": site, "pieces": F.ceil(load / tile_weight)}
        )
        assignments_df = lookup(
            vertices.select("vertex", "copies", family), self._families, ["family"]
        )
        salt = F.pmod(F.xxhash64("vertex"), "pieces").alias("piece")
        assignments_df = assignments_df.select(
            "vertex", "copies", family, load, "site", salt
        )
        self._points = sets.join(broadcast_if_small(assignments_df), "vertex")

    def all_links(self) -> DataFrame:
        """Return rows of a ``vertex``, a connected ``root`` and a partial ``n_links`` count."""
        routes_df = materialize(self._visits(), "visits")
        last_batch = self._shift(F.max(F.col("arrived") + F.col("load")) - 1).alias(
            "last_shift"
        )
        batches_df = routes_df.groupBy(*_HOST_KEY_COLUMNS).agg(last_batch)
        build_df = lookup(
            self._at_home(self._points), batches_df, _HOST_KEY_COLUMNS
        ).withColumn(
            "shift",
            F.explode(F.sequence(F.lit(0).cast("long"), F.zeroifnull("last_shift"))),
        )
        probe_df = (
            lookup(self._points, routes_df.drop("load"), ["family"], "inner")
            .filter("host_site != site OR host_piece < piece")
            .withColumn(
                "shift",
                self._shift(F.col("arrived") + F.col("piece") * self._tile_weight),
            )
        )
        return self._search(build_df, probe_df)

    def neighbouring_links(self) -> DataFrame:
        """Like ``all_links``, but only for split families, within and between adjacent tiles."""
        split_df = self._points.filter(F.col("load") > self._tile_weight)
        build_df = self._at_home(split_df).withColumn("shift", F.lit(0))
        probe_df = build_df.filter("piece > 0").withColumn(
            "host_piece", F.col("piece") - 1
        )
        return self._search(build_df, probe_df)

    def _visits(self) -> DataFrame:
        """Return the tiles each family must probe and the cumulative load before it (``arrived``).

        If a shingle is the rarest one two sets share, their overlap cannot exceed the remainder of
        either set from that position on. This bounds the prefix of shingles to emit and gives each
        one a ``reach``: the size of the largest set that could still match.
        """
        percent = self._percent
        size = F.col("size")
        n_shared = F.col("n_shared")
        prefix = F.slice(
            "shared", 1, (n_shared - F.ceil(size * percent / 100) + 1).cast("int")
        )
        max_match_size = (
            F.floor((n_shared - F.col("pos")) * (100 + percent) / percent) - size
        )
        prefixes_df = (
            self._points.withColumn("n_shared", F.size("shared").cast("long"))
            .select(
                "family", "load", "site", "piece", size, n_shared, F.posexplode(prefix)
            )
            .groupBy(F.col("col").alias("shingle"), "family", "load", "site")
            .agg(
                F.min(size).alias("size"),
                F.max(max_match_size).alias("reach"),
                F.min("piece").alias("first"),
                F.max("piece").alias("last"),
            )
        )
        cross_site_df = self._sites_to_visit(materialize(prefixes_df, "announced"))
        split_df = self._families.filter("pieces > 1 AND NOT is_connected")
        host_piece = F.explode(F.sequence("first", "last")).alias("host_piece")
        tile_window = Window.partitionBy(*_HOST_KEY_COLUMNS).orderBy("family")
        return (
            cross_site_df.union(
                split_df.selectExpr("family", "load", "site", "0", "pieces - 2")
            )
            .select("family", "load", F.col("site").alias("host_site"), host_piece)
            .distinct()
            .withColumn("arrived", F.sum("load").over(tile_window) - F.col("load"))
        )

    def _sites_to_visit(self, prefixes_df: DataFrame) -> DataFrame:
        """Join each family to the lower sites, and their tile ranges, that share a prefix shingle.

        The site side is pre-aggregated over its families. To handle skewed shingles, families and
        sites are split into blocks, and each pair of blocks gets its own join key.
        """
        n_blocks = F.ceil(F.count("*") * NUM_TOKEN_GROUPS / self._tile_weight).alias(
            "blocks"
        )
        is_multi_site = (F.min("site") < F.max("site")).alias("is_scattered")
        block_counts_df = (
            prefixes_df.groupBy("shingle")
            .agg(n_blocks, is_multi_site)
            .filter("is_scattered")
        )
        multi_site_df = lookup(
            prefixes_df, materialize(block_counts_df, "crowds"), ["shingle"], "inner"
        )
        sites_df = multi_site_df.groupBy("shingle", "blocks", "site").agg(
            *(F.min(name).alias(name) for name in ("size", "first")),
            *(F.max(name).alias(name) for name in ("reach", "last")),
        )
        probe_df = _replicate_across_blocks(
            multi_site_df, "family", "guest_block", "host_block"
        ).alias("guest")
        build_df = _replicate_across_blocks(
            sites_df, "site", "host_block", "guest_block"
        ).alias("host")
        return (
            probe_df.join(
                build_df.hint("merge"), ["shingle", "guest_block", "host_block"]
            )
            .filter("host.site < guest.site")
            .filter("guest.size <= host.reach AND host.size <= guest.reach")
            .select(
                "guest.family", "guest.load", "host.site", "host.first", "host.last"
            )
        )

    def _search(self, build_df: DataFrame, probe_df: DataFrame) -> DataFrame:
        percent = self._percent
        columns = [*_HOST_KEY_COLUMNS, "shift", "vertex", "copies", "size", "shared"]

        def search_batch(batch: pa.Table) -> pa.Table:
            return _search_tile(batch.sort_by("is_guest"), percent)

        combined_df = build_df.select(*columns, F.lit(False).alias("is_guest")).union(
            probe_df.select(*columns, F.lit(True))
        )
        schema = "vertex long, root long, n_links long"
        return materialize(
            combined_df.groupBy(*_HOST_KEY_COLUMNS, "shift").applyInArrow(
                search_batch, schema
            ),
            "links",
        )

    def _shift(self, cumulative_load: Column) -> Column:
        return F.floor(cumulative_load / (_TILES_PER_SHIFT * self._tile_weight))

    @staticmethod
    def _at_home(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {"host_site": F.col("site"), "host_piece": F.col("piece")}
        )


def _replicate_across_blocks(
    df: DataFrame, key_col: str, block_col: str, other_block_col: str
) -> DataFrame:
    """Hash each row to a block by ``key_col`` and replicate it for each block of the other side."""
    all_blocks = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    return df.withColumn(block_col, F.pmod(F.xxhash64(key_col), "blocks")).withColumn(
        other_block_col, all_blocks
    )


def _search_tile(batch: pa.Table, percent: int) -> pa.Table:
    """Return each matched vertex, its component ``root`` and its document matches in this batch."""
    n_build_rows = len(batch) - pc.sum(batch["is_guest"]).as_py()
    vertex_ids, copies, sizes = (
        batch[name].to_numpy() for name in ("vertex", "copies", "size")
    )
    sets = batch["shared"].combine_chunks()
    tree = CountTree(sets[:n_build_rows], sizes[:n_build_rows], NUM_TOKEN_GROUPS)

    # Self-join the build side only in the first batch, so that each pair is counted once.
    probe_start = n_build_rows if batch["shift"][0].as_py() else 0
    roots = np.arange(len(batch))
    n_links = np.zeros(len(batch), np.int64)
    for queries, matches in tree.search(
        sets[probe_start:], sizes[probe_start:], percent, roots[probe_start:].copy()
    ):
        np.add.at(n_links, probe_start + queries, copies[matches])
        np.add.at(n_links, matches, copies[probe_start + queries])
        _union_pairs(roots, probe_start + queries, matches)
    result = pa.table(
        {"vertex": vertex_ids, "root": vertex_ids[roots], "n_links": n_links}
    )
    return result.filter(n_links > 0)


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the components of each pair in place, using union-find with full path compression."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]
