"""Cluster videos by shared informative tags and words into themes finer than the categories."""

import logging
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.functions.aggregates import percent
from trendlake.operators.joins import lookup, null_safe_join, union_all
from trendlake.operators.ranking import SkewSafeWindow
from trendlake.operators.sizing import (
    broadcast_if_small,
    fits_broadcast,
    get_task_count,
)
from trendlake.operators.top import keep_first, top_n
from trendlake.plans.chart_rows import filter_known_region_and_date
from trendlake.plans.models import text
from trendlake.scratch import materialize
from trendlake.session import run_concurrently, get_rows_per_task

log = logging.getLogger(__name__)

# Tags are chosen to describe a video's topic; titles less so, and descriptions are mostly noise.
_FIELD_WEIGHTS = {"tag": 1.0, "title": 0.3, "text": 0.1}

# Label propagation has converged once at most this fraction of videos changes theme per iteration.
_CONVERGENCE_THRESHOLD = 0.02

# Approximate size of one video's terms, measured in chart rows.
_ROWS_PER_VIDEO = 5

_KEYWORDS_PER_THEME = 5
_REGION_MONTH = ["region", "month_start"]


def compute_theme_trends(rows: DataFrame, min_videos: int = 3) -> DataFrame:
    """Return each theme's video count, share and month-over-month share change by region and month.

    A theme is named after its seed term and described by ``keywords`` and its most frequent
    category. Videos that belong to no theme of at least ``min_videos`` are reported under a null
    theme, so the shares for a region and month sum to 100. A theme that drops off a region's charts
    gets a zero-count row for the following month.
    """
    video_themes, themes = discover_themes(rows, min_videos)
    counts = (
        filter_known_region_and_date(rows)
        .select(
            "video_id", "region", F.trunc("trending_date", "month").alias("month_start")
        )
        .distinct()
        .join(video_themes, "video_id", "left")
        .groupBy("theme", *_REGION_MONTH)
        .agg(F.count("*").alias("videos"))
    )
    counts = materialize(counts, "theme-months")
    totals = (
        counts.groupBy(*_REGION_MONTH)
        .agg(F.sum("videos").alias("total"))
        .withColumn("previous_total", _previous_month_value("total", ["region"]))
    )
    next_month_zeros = counts.withColumns(
        {"month_start": F.add_months("month_start", 1), "videos": F.lit(0)}
    )
    history = (
        union_all(counts, next_month_zeros)
        .groupBy("theme", *_REGION_MONTH)
        .agg(F.sum("videos").alias("videos"))
        .withColumn(
            "previous_videos", _previous_month_value("videos", ["theme", "region"])
        )
    )
    with_totals = lookup(history, totals, _REGION_MONTH, "inner", key_source=counts)
    enriched = lookup(with_totals, themes, ["theme"], key_source=counts)
    share = percent("videos", "total")
    previous_share = percent(F.zeroifnull("previous_videos"), "previous_total")
    return enriched.select(
        *themes.columns,
        *_REGION_MONTH,
        "videos",
        share.alias("share_pct"),
        (share - previous_share).alias("share_change_pct"),
    )


def discover_themes(rows: DataFrame, min_videos: int) -> tuple[DataFrame, DataFrame]:
    """Return each video's ``theme``, based on the text of all its rows, and a summary per theme.

    Runs label propagation on the bipartite video-term graph. Each video is seeded with its
    highest-weighted term. In each iteration, every term takes the most frequent theme among its
    videos and every video takes the theme with the most support from its terms, until at most 2% of
    the videos change theme. The only other stopping condition is a repeat of an earlier assignment,
    which would otherwise cycle forever and is logged as a warning. The number of themes is
    determined by the data, and categories are used only to describe them.
    """
    spark = rows.sparkSession
    [n_videos] = rows.agg(F.count_distinct("video_id")).first()
    n_partitions = get_task_count(
        spark, n_videos * _ROWS_PER_VIDEO, get_rows_per_task(spark)
    )
    video_terms = _extract_video_terms(rows, n_partitions)
    terms = _compute_term_weights(video_terms, n_videos, min_videos)
    # Cache the edges partitioned by video so each iteration moves only the theme labels to them.
    edges = _encode_terms(video_terms, terms, n_partitions).persist()
    try:
        edges.count()
        video_themes, term_themes = _propagate_labels(edges, terms, n_videos)
    finally:
        edges.unpersist()

    large_themes = _sizes(rows, video_themes).filter(
        F.col("theme_videos") >= min_videos
    )
    theme_sizes, keywords = run_concurrently(
        spark,
        lambda: materialize(large_themes, "themes"),
        lambda: materialize(_aggregate_keywords(term_themes), "keywords"),
    )
    themes = lookup(theme_sizes, keywords, ["theme"])
    return (
        lookup(video_themes, theme_sizes, ["theme"], "left_semi"),
        themes.select("theme", "keywords", "category_id", "theme_videos"),
    )


def _propagate_labels(
    edges: DataFrame, terms: DataFrame, n_videos: int
) -> tuple[DataFrame, DataFrame]:
    """Run label propagation and return the final theme assignments for videos and for terms."""
    weighted_edges = lookup(
        edges, terms.select("term_id", "weight"), ["term_id"], "inner"
    )
    seeds = keep_first(
        weighted_edges, ["video_id"], [text.stable_desc(F.col("weight")), "term_id"]
    )
    video_themes = _materialize_with_theme_names(
        seeds.select("video_id", F.col("term_id").alias("theme_id")), terms
    )
    term_themes = _assign_term_themes(edges, video_themes, terms)
    seen_checksums = set()
    while True:
        previous = video_themes
        video_themes = _best_supported(edges, term_themes, terms)
        term_themes = _assign_term_themes(edges, video_themes, terms)
        changed = null_safe_join(
            video_themes,
            broadcast_if_small(previous),
            video_themes.columns,
            "left_anti",
        )
        if (n_changed := changed.count()) <= _CONVERGENCE_THRESHOLD * n_videos:
            break
        if (checksum := _checksum(video_themes)) in seen_checksums:
            log.warning(
                "Themes do not settle: %d of %d videos swing to and fro",
                n_changed,
                n_videos,
            )
            break
        seen_checksums.add(checksum)
    decoded = lookup(term_themes, terms.select("term_id", "term"), ["term_id"], "inner")
    return video_themes, _materialize_with_theme_names(decoded, terms)


def _extract_video_terms(rows: DataFrame, n_partitions: int) -> DataFrame:
    """Return the distinct (video, term) pairs, hash-partitioned by ``video_id``."""
    texts = rows.select("video_id", "title", "tags_array", "description").distinct()
    texts = materialize(
        texts.select("video_id", text.field_prefixed_terms().alias("terms")),
        "text-terms",
    )
    by_video = texts.repartition(n_partitions, "video_id")
    return by_video.select("video_id", F.explode("terms").alias("term")).distinct()


def _compute_term_weights(
    video_terms: DataFrame, n_videos: int, min_videos: int
) -> DataFrame:
    """Return each term's document frequency (``videos``), ``weight`` and sorted ``term_id``.

    IDs sort in the same order as the terms. The weight peaks at a document frequency of
    sqrt(n_videos): rarer terms link few videos, more frequent ones act as stop words, and a term
    that appears in every video carries no information.
    """
    doc_freq = F.col("videos")
    fields = F.lit(list(_FIELD_WEIGHTS))
    freq_ratio = doc_freq / math.sqrt(n_videos or 1)
    field_weights = F.map_from_arrays(fields, F.lit(list(_FIELD_WEIGHTS.values())))
    weight = field_weights[F.substring_index("term", ":", 1)] * F.least(
        F.sqrt(freq_ratio), 1 / freq_ratio
    )
    terms = video_terms.groupBy("term").agg(F.count("*").alias("videos"))
    terms = terms.filter(doc_freq.between(max(min_videos, 2), n_videos - 1))
    weighted = materialize(
        terms.withColumns({"weight": weight, "all": F.lit(0)}), "term-weights"
    )
    indexed = SkewSafeWindow(weighted, ["all"], ["term"]).row_number("term_id").result()
    return materialize(indexed.drop("all"), "terms")


def _encode_terms(
    video_terms: DataFrame, terms: DataFrame, n_partitions: int
) -> DataFrame:
    """Return (``video_id``, ``term_id``) edges for the given terms, still partitioned by video."""
    edges = lookup(video_terms, terms, ["term"], "inner").select("video_id", "term_id")
    return (
        edges if fits_broadcast(terms) else edges.repartition(n_partitions, "video_id")
    )


def _get_theme_names(terms: DataFrame) -> DataFrame:
    return terms.select(
        F.col("term_id").alias("theme_id"), F.col("term").alias("theme")
    )


def _materialize_with_theme_names(df: DataFrame, terms: DataFrame) -> DataFrame:
    """Replace ``theme_id`` with the ``theme`` name and materialize the result."""
    if not fits_broadcast(terms):
        df = materialize(df, "theme-ids")
    with_names = lookup(df, _get_theme_names(terms), ["theme_id"], "inner")
    return materialize(with_names.drop("theme_id"), "theme-members")


def _previous_month_value(value_col: str, partition_cols: list[str]) -> Column:
    """Return the previous calendar month's value within the partition, or null if there is none."""
    month_index = F.year("month_start") * 12 + F.month("month_start")
    return F.max(value_col).over(
        Window.partitionBy(*partition_cols).orderBy(month_index).rangeBetween(-1, -1)
    )


def _assign_term_themes(
    edges: DataFrame, video_themes: DataFrame, terms: DataFrame
) -> DataFrame:
    """Assign each term its videos' most frequent theme, with ``support`` rising with agreement."""
    video_theme_ids = lookup(
        video_themes, _get_theme_names(terms), ["theme"], "inner"
    ).drop("theme")
    join_hint = "broadcast" if fits_broadcast(video_themes) else "shuffle_hash"
    counts = (
        edges.join(video_theme_ids.hint(join_hint), "video_id")
        .groupBy("term_id", "theme_id")
        .count()
    )
    term_themes = keep_first(counts, ["term_id"], [F.desc("count"), "theme_id"])
    agreement = (F.col("count") - 1) / (F.col("videos") - 1)
    support = (F.col("weight") * agreement**2).alias("support")
    weighted = term_themes.join(broadcast_if_small(terms), "term_id")
    return materialize(weighted.select("term_id", "theme_id", support), "term-themes")


def _best_supported(
    edges: DataFrame, term_themes: DataFrame, terms: DataFrame
) -> DataFrame:
    """Assign each video the ``theme`` with the highest total support from its terms."""
    candidates = lookup(edges, term_themes, ["term_id"], "inner")
    candidates = candidates.groupBy("video_id", "theme_id").agg(
        F.sum("support").alias("support")
    )
    top_themes = keep_first(
        candidates, ["video_id"], [text.stable_desc(F.col("support")), "theme_id"]
    )
    return _materialize_with_theme_names(top_themes.drop("support"), terms)


def _checksum(video_themes: DataFrame) -> int:
    """Return an order-independent checksum of the assignments by summing 64-bit row hashes."""
    return int(
        video_themes.agg(
            F.sum(F.xxhash64("video_id", "theme").cast("decimal(38)"))
        ).first()[0]
    )


def _sizes(rows: DataFrame, video_themes: DataFrame) -> DataFrame:
    """Return each theme's video count and top category, using each video's lowest category ID."""
    videos = rows.groupBy("video_id").agg(F.min("category_id").alias("category_id"))
    category_counts = (
        video_themes.join(videos, "video_id").groupBy("theme", "category_id").count()
    )
    return category_counts.groupBy("theme").agg(
        F.max_by("category_id", F.struct("count", "category_id")).alias("category_id"),
        F.sum("count").alias("theme_videos"),
    )


def _aggregate_keywords(term_themes: DataFrame) -> DataFrame:
    order_by = [text.stable_desc(F.col("support")), "term"]
    top_terms = top_n(term_themes, ["theme"], order_by, _KEYWORDS_PER_THEME, "place")
    sorted_terms = F.sort_array(F.collect_list(F.struct("place", "term")))["term"]
    return top_terms.groupBy("theme").agg(
        F.array_join(sorted_terms, ", ").alias("keywords")
    )
