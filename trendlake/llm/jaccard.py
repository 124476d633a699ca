"""Exact Jaccard self-join of documents on word shingles, using count-vector R-trees.

Identical sets are merged into one vertex. Each vertex probes the R-trees of the tiles that may
contain a match, and the verified links are grouped into connected components.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.llm.documents import document_identity, join_on_identity
from trendlake.llm.shingles import find_shared_shingles
from trendlake.llm.tiles import NUM_TOKEN_GROUPS, TILE_WEIGHT, Tiles
from trendlake.operators.components import connected_components
from trendlake.operators.joins import lookup, union_all
from trendlake.scratch import materialize


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    key: Column | str = "doc_id",
    count_links: bool = True,
    tile_weight: int = TILE_WEIGHT,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    Text is split on ASCII whitespace and A-Z is lowercased. A shingle is ``width`` consecutive
    words, and a shorter text forms a single shingle. Shingles are compared by hash. Returns one row
    per input row: its ``key`` as ``doc_id``, ``n_shingles``, ``component_id`` (the smallest key in
    its connected component) and, with ``count_links``, ``n_links``. Counting requires verifying
    every link between distinct near-duplicates; without it, comparisons within a large group are
    skipped once the group is connected.

    Texts that are null or have no words get no shingles or links. Long texts are not truncated.
    Duplicate rows link to each other. A null key is linked like any other but is never chosen as a
    component id. Other columns are ignored, and empty input produces empty output.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive and percent between 1 and 100")
    texts = docs.select(key, "text").toDF("id", "text")
    shingled_docs = materialize(
        find_shared_shingles(texts, width, percent), "shingle-sets"
    )
    candidates = shingled_docs.filter("digest IS NOT NULL")
    sets = candidates.select(F.col("row").alias("vertex"), "size", "shared")
    vertices = _merge_exact_duplicates(candidates)

    tiles = Tiles(vertices, sets, percent, tile_weight)
    link_dfs = []
    if tiles.has_split_family and not count_links:
        link_dfs.append(tiles.neighbouring_links())
        tiles = Tiles(
            _regroup_large_components(vertices, link_dfs[0], tile_weight),
            sets,
            percent,
            tile_weight,
        )
    components = _summarize_components(
        vertices, union_all(*link_dfs, tiles.all_links())
    )

    singletons = shingled_docs.filter("digest IS NULL").withColumn(
        "component_id", F.col("id")
    )
    return union_all(singletons, lookup(candidates, components, ["digest"])).select(
        F.col("id").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        "component_id",
        *([F.zeroifnull("n_links").alias("n_links")] if count_links else []),
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each near-duplicate cluster.

    Null ids sort last, and duplicate rows are reduced to one. Texts without words are always kept.
    All columns are preserved.
    """
    clustered = jaccard_join(
        docs, width, percent, document_identity(), count_links=False
    )
    by_identity = clustered.filter("n_shingles > 0").groupBy(
        F.col("doc_id").alias("identity")
    )
    is_canonical = F.bool_or(F.col("doc_id") == F.col("component_id")).alias("stays")
    duplicates = by_identity.agg(is_canonical, F.count("*").alias("rows")).filter(
        "NOT stays OR rows > 1"
    )
    duplicates = materialize(duplicates, "surplus")
    unique_docs = join_on_identity(docs, duplicates.select("identity"), "left_anti")
    repeated_keys = duplicates.filter("stays").select("identity")
    if repeated_keys.isEmpty():
        return unique_docs
    deduplicated = join_on_identity(docs, repeated_keys, "left_semi").dropDuplicates(
        ["doc_id", "text"]
    )
    return unique_docs.union(deduplicated)


def _merge_exact_duplicates(shingled_docs: DataFrame) -> DataFrame:
    """Return one ``vertex`` per distinct shingle set."""
    merged = shingled_docs.groupBy("digest").agg(
        F.min("row").alias("vertex"),
        F.min("id").alias("least_id"),
        F.count("*").alias("copies"),
        F.min("anchor").alias("family"),
        (F.min("size") + NUM_TOKEN_GROUPS).alias("weight"),
    )
    return materialize(merged, "vertices").withColumn("is_connected", F.lit(False))


def _with_component(vertices: DataFrame, links: DataFrame) -> DataFrame:
    edges = links.filter("vertex != root").select("vertex", "root").toDF("a", "b")
    labelled = vertices.join(connected_components(edges), "vertex", "left")
    return labelled.withColumn("component", F.coalesce("component", "vertex"))


def _regroup_large_components(
    vertices: DataFrame, links: DataFrame, tile_weight: int
) -> DataFrame:
    """Assign a separate ``family`` to each connected component that exceeds ``tile_weight``."""
    labelled = materialize(_with_component(vertices, links), "labelled")
    oversize_flags = labelled.groupBy("component").agg(
        (F.sum("weight") > tile_weight).alias("is_connected")
    )
    family = F.when(F.col("is_connected"), F.xxhash64("component")).otherwise(
        F.col("family")
    )
    flagged = lookup(labelled.drop("is_connected"), oversize_flags, ["component"])
    return materialize(flagged.withColumn("family", family), "vertices")


def _summarize_components(vertices: DataFrame, links: DataFrame) -> DataFrame:
    """Return the ``component_id`` and per-document ``n_links`` for each ``digest``."""
    link_counts = links.groupBy("vertex").agg(F.sum("n_links").alias("partners"))
    n_links = (F.zeroifnull("partners") + F.col("copies") - 1).alias("n_links")
    labelled = _with_component(vertices, links).join(link_counts, "vertex", "left")
    labelled = materialize(
        labelled.select("digest", "least_id", "component", n_links), "labelled"
    )
    component_ids = labelled.groupBy("component").agg(
        F.min("least_id").alias("component_id")
    )
    summary = lookup(labelled, component_ids, ["component"]).select(
        "digest", "component_id", "n_links"
    )
    return materialize(summary, "components")
