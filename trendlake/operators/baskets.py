"""Market basket analysis: frequent pairs and frequent itemsets.

Both operators take materialized, distinct ``(basket, item)`` rows. They first prune items below the
minimum support, and neither limits basket size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.operators.joins import lookup, union_all
from trendlake.operators.sizing import measure_group_sizes
from trendlake.operators.top import top_n
from trendlake.scratch import materialize
from trendlake.session import run_concurrently

# Maximum number of items that are combined with each other within a single row.
_ITEMS_PER_BLOCK = 200


def find_frequent_pairs(
    basket_items: DataFrame, min_support: int, block_size: int = _ITEMS_PER_BLOCK
) -> DataFrame:
    """Return the item pairs ``a < b`` that co-occur in at least ``min_support`` baskets.

    ``shared`` counts those baskets, ``baskets_a`` and ``baskets_b`` count all baskets of each item,
    and ``lift`` is the ratio of observed to expected co-occurrences. Baskets of up to
    ``block_size`` items are exploded in place and partially aggregated before the shuffle. Longer
    baskets are never exploded in full; see :func:`_add_long_basket_counts`.
    """
    supports, basket_sizes = run_concurrently(
        basket_items.sparkSession,
        lambda: _find_frequent_items(basket_items, min_support),
        lambda: measure_group_sizes(basket_items, ["basket"]),
    )
    basket_items = lookup(basket_items, supports, ["item"], "left_semi")
    if basket_sizes.largest <= block_size:
        counts = _count_short_basket_pairs(basket_items)
    else:
        long_baskets = (
            basket_items.groupBy("basket").count().filter(F.col("count") > block_size)
        )
        with_sizes = lookup(
            basket_items, materialize(long_baskets, "long-baskets"), ["basket"]
        )
        counts = _count_short_basket_pairs(with_sizes.filter("count IS NULL"))
        long_basket_items = materialize(
            with_sizes.filter("count IS NOT NULL"), "long-members"
        )
        counts = _add_long_basket_counts(
            counts, long_basket_items, min_support, block_size
        )

    pairs = materialize(counts.filter(F.col("shared") >= min_support), "pairs")
    with_support_a = lookup(pairs, supports.toDF("a", "baskets_a"), ["a"])
    with_supports = lookup(
        with_support_a, supports.toDF("b", "baskets_b"), ["b"], key_source=pairs
    )
    expected_count = (
        F.col("baskets_a") / max(basket_sizes.groups, 1) * F.col("baskets_b")
    )
    return with_supports.withColumn("lift", F.col("shared") / expected_count)


def find_frequent_itemsets(
    basket_items: DataFrame,
    basket_values: DataFrame,
    min_support: int,
    max_size: int,
    block_size: int = _ITEMS_PER_BLOCK,
) -> DataFrame:
    """Return the itemsets of size 2 to ``max_size`` that occur in at least ``min_support`` baskets.

    ``items`` is the sorted itemset, ``baskets`` counts the baskets that contain it, and ``value``
    sums their values from ``basket_values``. Itemsets grow one item at a time, using only items
    that were frequent after the same prefix (Apriori). Baskets with more than ``block_size`` items
    are split across tasks.
    """
    basket_items = lookup(
        basket_items,
        _find_frequent_items(basket_items, min_support),
        ["item"],
        "left_semi",
    )
    grouped_by_items = (
        _collect_basket_items(basket_items)
        .filter(F.size("rest") > 1)
        .join(basket_values, "basket")
        .groupBy("rest")
    )
    baskets = grouped_by_items.agg(
        F.count("*").alias("baskets"), F.sum("value").alias("value")
    )

    prefixes = _build_initial_prefixes(materialize(baskets, "baskets"), block_size)
    levels = []
    for size in range(2, max_size + 1):
        itemsets = (
            prefixes.withColumn("item", F.explode("rest"))
            .groupBy("prefix", "item")
            .agg(F.sum("baskets").alias("baskets"), F.sum("value").alias("value"))
            .filter(F.col("baskets") >= min_support)
        )
        if size < max_size:
            itemsets = materialize(itemsets, "sets")
            prefixes = _extend_prefixes(
                _prune_infrequent_extensions(prefixes, itemsets)
            )
        levels.append(itemsets)
    items = F.array_append("prefix", F.col("item"))
    return union_all(*levels).select(items.alias("items"), "baskets", "value")


def _find_frequent_items(basket_items: DataFrame, min_support: int) -> DataFrame:
    counts = basket_items.groupBy("item").count()
    return materialize(counts.filter(F.col("count") >= min_support), "items")


def _collect_basket_items(basket_items: DataFrame) -> DataFrame:
    return basket_items.groupBy("basket").agg(
        F.sort_array(F.collect_list("item")).alias("rest")
    )


def _items_after(position_col: str) -> Column:
    """Return the items of ``rest`` after the zero-based index in ``position_col``."""
    return F.slice("rest", F.col(position_col) + 2, F.size("rest"))


def _count_short_basket_pairs(basket_items: DataFrame) -> DataFrame:
    return (
        _collect_basket_items(basket_items)
        .select("rest", F.posexplode("rest").alias("position", "a"))
        .select("a", F.explode(_items_after("position")).alias("b"))
        .groupBy("a", "b")
        .agg(F.count("*").alias("shared"))
    )


def _add_long_basket_counts(
    counts: DataFrame, long_basket_items: DataFrame, min_support: int, block_size: int
) -> DataFrame:
    """Add co-occurrence counts from long baskets to every pair that can reach ``min_support``.

    Uses prefix filtering: the shortest basket shared by a frequent pair cannot be among the
    ``min_support - 1`` longest baskets of either item. Those baskets are therefore deferred: they
    are skipped during candidate generation and only checked against candidates found elsewhere, so
    a few very large baskets add almost no cost.
    """
    membership_keys = ["basket", "item"]
    longest_baskets = top_n(
        long_basket_items,
        ["item"],
        [F.desc("count"), "basket"],
        min_support - 1,
        "_rank",
    )
    deferred = materialize(longest_baskets.select(*membership_keys), "set-aside")
    remaining = materialize(
        long_basket_items.join(deferred, membership_keys, "left_anti"), "other-members"
    )
    candidates = materialize(
        _sum_pair_counts(counts, _generate_pairs_by_block(remaining, block_size)),
        "found-pairs",
    )

    def match_deferred(
        item_col: str, other_col: str, memberships: DataFrame
    ) -> DataFrame:
        """Emit each candidate once per deferred basket of ``item_col`` containing ``other_col``."""
        candidate_baskets = lookup(
            candidates, deferred.toDF("basket", item_col), [item_col], "inner"
        )
        other_items = memberships.select(*membership_keys).toDF("basket", other_col)
        return lookup(
            candidate_baskets, other_items, other_items.columns, "left_semi"
        ).withColumn("shared", F.lit(1))

    # To avoid double counting, a basket deferred for both items is counted only for ``a``.
    return _sum_pair_counts(
        candidates,
        match_deferred("a", "b", long_basket_items),
        match_deferred("b", "a", remaining),
    )


def _generate_pairs_by_block(basket_items: DataFrame, block_size: int) -> DataFrame:
    """Generate each basket's item pairs with a blocked self-join, one pair of blocks per row.

    The ``count`` column must hold the basket size.
    """
    blocks = (
        basket_items.withColumn(
            "blocks", F.ceil(F.col("count") / block_size).cast("int")
        )
        .groupBy(
            "basket", "blocks", (F.pmod(F.hash("item"), "blocks") + 1).alias("block")
        )
        .agg(F.collect_list("item").alias("items"))
        .select("basket", "block", F.explode(F.sequence(F.lit(1), "blocks")), "items")
    )
    return (
        blocks.toDF("basket", "i", "j", "firsts")
        .repartition("basket", "i", "j")
        .join(blocks.toDF("basket", "j", "i", "seconds"), ["basket", "i", "j"])
        .select(F.explode("firsts").alias("a"), "seconds")
        .select("a", F.explode("seconds").alias("b"), F.lit(1).alias("shared"))
        .filter("a < b")
    )


def _sum_pair_counts(*counts: DataFrame) -> DataFrame:
    return union_all(*counts).groupBy("a", "b").agg(F.sum("shared").alias("shared"))


def _build_initial_prefixes(baskets: DataFrame, block_size: int) -> DataFrame:
    """Build the single-item prefixes, distributing the blocks of long baskets across tasks."""
    basket_size = F.size("rest")
    block_index = F.explode(
        F.sequence(F.lit(0), F.floor((basket_size - 1) / block_size))
    )
    blocks = baskets.withColumn("prefix", F.slice("rest", 1, 0)).withColumn(
        "part", block_index
    )
    num_partitions = int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    long_basket_blocks = blocks.filter(basket_size > block_size).repartition(
        num_partitions, "rest", "part"
    )
    is_in_block = F.floor(F.col("position") / block_size) == F.col("part")
    return _extend_prefixes(
        blocks.filter(basket_size <= block_size).union(long_basket_blocks), is_in_block
    )


def _extend_prefixes(
    prefixes: DataFrame, condition: Column | str = "true"
) -> DataFrame:
    """Extend each prefix by each item of ``rest``, keeping only the later items in ``rest``."""
    extensions = prefixes.select("*", F.posexplode("rest").alias("position", "item"))
    return extensions.filter(condition).select(
        F.array_append("prefix", F.col("item")).alias("prefix"),
        _items_after("position").alias("rest"),
        "baskets",
        "value",
    )


def _prune_infrequent_extensions(prefixes: DataFrame, itemsets: DataFrame) -> DataFrame:
    frequent_extensions = itemsets.groupBy("prefix").agg(
        F.collect_list("item").alias("followers")
    )
    frequent_items = F.sort_array(F.array_intersect("rest", "followers"))
    joined = lookup(prefixes, frequent_extensions, ["prefix"], "inner")
    return joined.withColumn("rest", frequent_items).drop("followers")
