"""Model a video's first-day chart performance from features known at publish time."""

import math
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.functions.measures import engagement_tier
from trendlake.operators.joins import lookup
from trendlake.operators.regression import fit_least_squares
from trendlake.plans.models import HOLDOUT_START_DATE
from trendlake.scratch import materialize

# Columns that have a group effect on engagement, each with a pseudo-count that shrinks the effects
# of small groups toward zero.
_GROUP_SHRINKAGE = {"category_id": 3, "region": 30, "channel_title": 2}

# Avoids log(0) when the engagement rate is 0.
_RATE_OFFSET = 0.1

_SUNDAY, _SATURDAY = 1, 7


def fit_views_regression(first_appearances: DataFrame) -> DataFrame:
    """Regress log first-day views on publishing features and return the OLS coefficients."""
    features = _publishing_features()
    samples = first_appearances.filter("views >= 0").withColumns(
        {**features, "log_views": F.log1p("views")}
    )
    model = fit_least_squares(
        samples.dropna(subset=list(features)), list(features), "log_views"
    )
    coefficients = [
        {"term": term, "coefficient": value, "videos": model.rows}
        for term, value in {"intercept": model.intercept, **model.slopes}.items()
    ]
    return first_appearances.sparkSession.createDataFrame(
        pa.Table.from_pylist(coefficients)
    )


def predict_tiers(
    first_appearances: DataFrame, holdout_from: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Return the actual and predicted engagement tier of each video from ``holdout_from`` onward.

    The log engagement rate is modelled as a linear function of the publishing features plus group
    effects for category, region and channel. Effects are stored in lookup tables rather than as
    model coefficients, so the model scales to any number of channels. Unseen groups have no effect.
    """
    features = _publishing_features()
    videos = first_appearances.filter(
        "views > 0 AND engagement_rate IS NOT NULL"
    ).select(
        "video_id",
        F.col("engagement_tier").alias("actual_tier"),
        (F.col("trending_date") < holdout_from).alias("is_training"),
        F.ln(F.greatest("engagement_rate", F.lit(0)) + _RATE_OFFSET).alias("log_rate"),
        *_GROUP_SHRINKAGE,
        *[F.zeroifnull(expr).alias(name) for name, expr in features.items()],
    )
    videos = materialize(videos, "debuts")
    model = fit_least_squares(videos.filter("is_training"), list(features), "log_rate")
    scored = videos.withColumn("fitted", model.prediction())
    fitted = F.col("fitted")
    for group_col, shrinkage in _GROUP_SHRINKAGE.items():
        effect = F.sum(F.col("log_rate") - fitted) / (F.count("*") + shrinkage)
        effects = (
            scored.filter("is_training").groupBy(group_col).agg(effect.alias("effect"))
        )
        with_effects = lookup(
            scored, materialize(effects, "effects"), [group_col], key_source=videos
        )
        scored = with_effects.withColumn(
            "fitted", fitted + F.zeroifnull("effect")
        ).drop("effect")
    predicted_tier = engagement_tier(F.exp(fitted) - _RATE_OFFSET).alias(
        "predicted_tier"
    )
    return scored.filter("NOT is_training").select(
        "video_id", "actual_tier", predicted_tier
    )


def _publishing_features() -> dict[str, Column]:
    """Return the feature expressions, encoding the hour cyclically so 23:00 is close to midnight.

    Rounding removes floating-point error so the sines of symmetric hours are exactly equal.
    """
    angle = F.col("publish_hour") * (math.tau / 24)
    return {
        "title_length": F.col("title_length"),
        "tag_count": F.col("tag_count"),
        "hour_sin": F.round(F.sin(angle), 14),
        "hour_cos": F.round(F.cos(angle), 14),
        "weekend": F.col("publish_day_of_week").isin(_SATURDAY, _SUNDAY).cast("int"),
    }
