"""Forecast next-day views and cross-region breakouts for trending videos."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.operators.joins import lookup
from trendlake.plans.chart_rows import video_history_window, get_latest_entries
from trendlake.plans.models import HOLDOUT_START_DATE
from trendlake.scratch import materialize

# Growth is assumed not to vary once a video's age or time on the chart exceeds this many days.
_MAX_AGE_DAYS = 20

# Number of day pairs at which an age's median growth is weighted equally with the global median.
_SHRINKAGE_PAIRS = 3

_MEDIAN_ACCURACY = 1_000

BREAKOUT_DAYS = 7
_BREAKOUT_FEATURES = ["views", "likes", "comment_count"]

# Columns that are target-encoded by historical breakout rate, and the pseudo-count that shrinks
# small groups toward the base rate.
_BREAKOUT_GROUPS = ["category_id", "region"]
_BREAKOUT_SHRINKAGE = 30


def forecast_views(
    rows: DataFrame, holdout_from: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Predict the views of each entry from ``holdout_from`` onward using the previous day's data.

    Growth slows with age, so the forecast applies the median log growth observed at the video's
    age. The median is used because it minimises the absolute log error.
    """
    day_pairs = materialize(_pair_consecutive_days(rows), "pairs")
    is_training = F.col("trending_date") < holdout_from
    training = day_pairs.filter(is_training)
    holdout = day_pairs.filter(~is_training)

    median_growth = F.percentile_approx(
        F.log1p("views") - F.col("log_base"), 0.5, _MEDIAN_ACCURACY
    )
    [global_median] = training.agg(F.zeroifnull(median_growth)).first()
    weight = F.count("*") / (F.count("*") + _SHRINKAGE_PAIRS)
    growth_by_age = training.groupBy("age").agg(
        (global_median + (median_growth - global_median) * weight).alias("growth")
    )

    predicted = F.expm1(F.col("log_base") + F.coalesce("growth", F.lit(global_median)))
    return lookup(holdout, materialize(growth_by_age, "growth"), ["age"]).select(
        "video_id",
        "region",
        "trending_date",
        "previous_views",
        "views",
        F.greatest(predicted, F.lit(0.0)).alias("predicted_views"),
    )


def predict_breakouts(
    rows: DataFrame, holdout_from: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Predict the probability that each holdout video reaches a new region within a week.

    The logistic regression uses only features from the first chart day. It is trained on videos
    whose one-week label window ends before ``holdout_from``. Holdout videos whose label window is
    still incomplete are excluded.
    """
    videos = materialize(_build_first_day_features(rows), "first-days")
    first_date = F.col("first_date")
    is_training = first_date < holdout_from - timedelta(days=BREAKOUT_DAYS)
    has_full_window = (
        first_date + BREAKOUT_DAYS <= videos.agg(F.max("last_day")).scalar()
    )
    n_positive, n_total = (
        videos.filter(is_training).agg(F.count_if("spread"), F.count("*")).first()
    )
    if 0 < n_positive < n_total:
        videos = _with_group_features(
            videos, is_training, base_rate=n_positive / n_total
        )
        probability = 1 / (1 + F.exp(-_fit_log_odds(videos.filter(is_training))))
    else:
        probability = F.lit((n_positive + 1) / (n_total + 2))
    holdout = videos.filter((first_date >= holdout_from) & has_full_window)
    return holdout.select(
        "video_id", "first_date", "spread", probability.alias("probability")
    )


def _pair_consecutive_days(rows: DataFrame) -> DataFrame:
    """Pair each entry with features from the previous day's entry, dropping entries without one.

    If ``days_to_trend`` is null or out of range, ``age`` falls back to the negated number of days
    on the chart. A view count of 0 is treated as a reporting gap, in which case ``log_base`` uses
    the running maximum.
    """
    history_window = video_history_window()
    views = F.col("views")
    days_to_trend = F.col("days_to_trend")
    days_on_chart = F.least(F.row_number().over(history_window), F.lit(_MAX_AGE_DAYS))
    day_pairs = get_latest_entries(rows, "views", "days_to_trend").select(
        "video_id",
        "region",
        F.col("trending_date").alias("previous_date"),
        F.lead("trending_date").over(history_window).alias("trending_date"),
        views.alias("previous_views"),
        F.lead(views).over(history_window).alias("views"),
        F.log1p(
            F.when(views > 0, views).otherwise(F.max(views).over(history_window))
        ).alias("log_base"),
        F.when(days_to_trend.between(0, _MAX_AGE_DAYS), days_to_trend)
        .otherwise(-days_on_chart)
        .alias("age"),
    )
    return day_pairs.filter(
        "trending_date = previous_date + 1 AND previous_views >= 0 AND views >= 0"
    )


def _build_first_day_features(rows: DataFrame) -> DataFrame:
    """Return each video's first-day feature array (``signals``) and breakout label (``spread``)."""
    feature_cols = ["category_id", *_BREAKOUT_FEATURES]
    first_by_region = (
        get_latest_entries(rows, *feature_cols)
        .groupBy("video_id", "region")
        .agg(
            F.min("trending_date").alias("day"),
            F.max("trending_date").alias("last_day"),
            *[F.min_by(name, "trending_date").alias(name) for name in feature_cols],
        )
        .withColumn(
            "delay",
            F.datediff("day", F.min("day").over(Window.partitionBy("video_id"))),
        )
    )
    is_first_day = F.col("delay") == 0
    counts = [F.max(F.when(is_first_day, F.col(name))) for name in _BREAKOUT_FEATURES]
    log_counts = [F.log1p(F.greatest(count, F.lit(0))) for count in counts]
    return first_by_region.groupBy("video_id").agg(
        F.min("day").alias("first_date"),
        F.max("last_day").alias("last_day"),
        F.bool_or(F.col("delay").between(1, BREAKOUT_DAYS)).alias("spread"),
        F.array(F.ln(F.count_if(is_first_day)), *log_counts).alias("signals"),
        *[
            F.min(F.when(is_first_day, F.col(name))).alias(name)
            for name in _BREAKOUT_GROUPS
        ],
    )


def _with_group_features(
    videos: DataFrame, is_training: Column, base_rate: float
) -> DataFrame:
    """Append each group's smoothed training breakout rate, minus ``base_rate``, to ``signals``."""
    excess_rate = F.sum(F.col("spread").cast("int") - base_rate) / (
        F.count("*") + _BREAKOUT_SHRINKAGE
    )
    encoded = videos
    for group_col in _BREAKOUT_GROUPS:
        rates = (
            videos.filter(is_training)
            .groupBy(group_col)
            .agg(excess_rate.alias("excess"))
        )
        encoded = (
            lookup(encoded, materialize(rates, "rates"), [group_col], key_source=videos)
            .withColumn("signals", F.array_append("signals", F.zeroifnull("excess")))
            .drop("excess")
        )
    return encoded


def _fit_log_odds(training: DataFrame) -> Column:
    """Fit a logistic regression of ``spread`` on ``signals`` and return its log-odds expression."""
    samples = training.select(
        array_to_vector("signals").alias("features"),
        F.col("spread").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.01, maxIter=20, tol=1e-4).fit(samples)
    terms = (
        weight * F.get("signals", i)
        for i, weight in enumerate(model.coefficients.tolist())
    )
    return sum(terms, F.lit(model.intercept))
