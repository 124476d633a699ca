"""Classify videos by their text. Models are stored as tables, so vocabulary size is unbounded."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.functions.terms import distinct_tags, distinct_words
from trendlake.operators.joins import lookup
from trendlake.operators.top import keep_first
from trendlake.plans.models import HOLDOUT_START_DATE
from trendlake.scratch import materialize

# Information gain, in nats per occurrence, that a term must exceed to be used as a feature.
MIN_GAIN = 0.3


def field_prefixed_terms() -> Column:
    """Return a row's tags, title words and description words, each prefixed with its field."""

    def add_prefix(field: str, terms: Column) -> Column:
        return F.transform(
            F.coalesce(terms, F.array()), lambda t: F.concat(F.lit(f"{field}:"), t)
        )

    return F.concat(
        add_prefix("tag", distinct_tags()),
        add_prefix("title", distinct_words("title")),
        add_prefix("text", distinct_words("description")),
    )


def extract_video_terms(first_appearances: DataFrame) -> DataFrame:
    """Return each video's trending date, category and ``terms`` array."""
    videos = first_appearances.withColumn("terms", field_prefixed_terms())
    return materialize(
        videos.select("video_id", "trending_date", "category_id", "terms"), "terms"
    )


def explode_terms(videos: DataFrame) -> DataFrame:
    """Return one row per video and ``term``, with the video's category."""
    return videos.select("video_id", "category_id", F.explode("terms").alias("term"))


def stable_desc(score: Column) -> Column:
    """Sort by descending score, rounded so floating-point summation order does not affect ties."""
    return F.round(score, 9).desc()


def compute_category_priors(labelled: DataFrame) -> DataFrame:
    """Compute each category's prior as its share of the labelled videos."""
    counts = labelled.groupBy("category_id").count()
    share = F.col("count") / counts.agg(F.sum("count")).scalar()
    return materialize(counts.select("category_id", share.alias("prior")), "priors")


def select_informative_terms(labelled: DataFrame, priors: DataFrame) -> DataFrame:
    """Return the terms whose ``gain`` exceeds ``MIN_GAIN``, with category weights in ``votes``.

    The gain measures how much better a term's other occurrences predict the category of each
    occurrence than the priors do (leave-one-out). Stop words in any language and terms that occur
    only once have no gain and are filtered out.
    """
    term_counts = explode_terms(labelled).groupBy("term", "category_id").count()
    count = F.col("count")
    prior = F.col("prior")
    doc_freq = F.sum("count")
    gain = F.sum(count * F.log1p((count - 1) / prior)) / doc_freq - F.ln(doc_freq)
    category_weight = F.struct("category_id", F.log1p(count / prior).alias("weight"))
    terms = (
        lookup(term_counts, priors, ["category_id"], "inner")
        .groupBy("term")
        .agg(
            doc_freq.alias("videos"),
            gain.alias("gain"),
            F.collect_list(category_weight).alias("votes"),
        )
    )
    return materialize(terms.filter(F.col("gain") > MIN_GAIN), "terms")


def suggest_categories(
    first_appearances: DataFrame, holdout_from: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Predict a category for each video that is unlabelled or dated ``holdout_from`` or later.

    Uses naive Bayes with each term weighted by its gain. Videos with no informative terms fall back
    to the most frequent category.
    """
    videos = extract_video_terms(first_appearances)
    is_training = F.isnotnull("category_id") & (F.col("trending_date") < holdout_from)
    training = videos.filter(is_training)
    holdout = videos.filter(~is_training)
    priors = compute_category_priors(training)

    scores = (
        lookup(
            explode_terms(holdout),
            select_informative_terms(training, priors),
            ["term"],
            "inner",
        )
        .select("video_id", "gain", F.inline("votes"))
        .groupBy("video_id", "category_id")
        .agg(F.sum(F.col("gain") * F.col("weight")).alias("evidence"))
    )
    posterior_order = [stable_desc(F.col("evidence") + F.ln("prior")), "category_id"]
    top_categories = keep_first(
        lookup(scores, priors, ["category_id"]), ["video_id"], posterior_order
    )
    majority_category = priors.agg(
        F.min_by("category_id", F.struct(-F.col("prior"), "category_id"))
    )
    prediction = F.coalesce("winner", majority_category.scalar()).alias(
        "predicted_category_id"
    )
    return holdout.join(
        top_categories.select("video_id", F.col("category_id").alias("winner")),
        "video_id",
        "left",
    ).select("video_id", "category_id", prediction)
