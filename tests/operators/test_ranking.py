"""Tests that ranks and quantiles are exact regardless of how a group is partitioned."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows
from tests.support.frames import make_df
from trendlake.operators.quantiles import exact_quantiles
from trendlake.operators.ranking import SkewSafeWindow


@pytest.fixture
def scores(spark):
    """Return a skewed group with many ties and duplicates, a null group and a single-row group."""
    rng = random.Random(2)
    rows = [
        (
            rng.choice(["a", "a", "b", None]),
            rng.choice([1, 2, None]),
            rng.randrange(9),
            i,
        )
        for i in range(200)
    ]
    rows += [("a", 1, 4, -1)] * 100 + [("alone", 1, 0, 0)]
    return make_df(spark, "chart string, kind int, score int, id int", rows)


def test_skew_safe_window_matches_native_window(scores, either_size):
    order_by = [F.desc("score"), "id"]
    skew_safe_window = SkewSafeWindow(scores, ["chart"], order_by)
    skew_safe_window.row_number("rank").row_number("kind_rank", within=["kind"])
    skew_safe_window.running_total("running", "score").total(
        "total", "score"
    ).share_behind("behind", "score")

    chart_window = Window.partitionBy("chart")
    expected_df = scores.select(
        "*", F.row_number().over(chart_window.orderBy(*order_by)).alias("rank")
    ).select(
        "*",
        F.row_number().over(Window.partitionBy("chart", "kind").orderBy("rank")),
        F.sum("score").over(chart_window.orderBy("rank")),
        F.sum("score").over(chart_window),
        F.percent_rank().over(chart_window.orderBy("score")),
    )
    assert_same_rows(skew_safe_window.result(), expected_df)


def test_exact_quantiles_match_numpy(spark, either_size):
    rng = np.random.default_rng(3)
    groups = {
        "spread": rng.lognormal(5, 2, 6_001).tolist(),
        "tied": [7.0] * 5_000 + rng.normal(7, 1, 1_000).tolist(),
        None: [-1.0, 4.0],
        "alone": [3.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    probabilities = {"least": 0.0, "q1": 0.25, "p90": 0.9, "most": 1.0}
    values_df = make_df(
        spark, "key string, value double", [*rows, ("only nulls", None)]
    )
    assert_same_rows(
        exact_quantiles(values_df, ["key"], "value", probabilities),
        [
            (k, len(v), *np.quantile(v, list(probabilities.values())).tolist())
            for k, v in groups.items()
        ],
    )
