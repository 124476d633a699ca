"""Weighted PageRank on an undirected graph, using one join and one aggregation per iteration.

The transition matrix of an undirected graph has real eigenvalues, so Chebyshev acceleration
applies. It reaches a given accuracy in about a third as many iterations as power iteration.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.operators.components import symmetrize_edges
from trendlake.operators.joins import lookup
from trendlake.scratch import materialize
from trendlake.session import get_rows_per_task, clone_session

_STEPS_PER_CYCLE = 20
_MAX_CYCLES = 10
_MIN_ARCS_PER_TASK = 20_000


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return the degree (``links``) and PageRank ``score`` of each ``vertex``.

    ``edges`` is a materialized edge list with columns ``(a, b, weight)``. Iterations run in cycles,
    and the scores are materialized after each cycle, until every score is provably within the
    relative ``tolerance`` of the exact solution.
    """
    spark = edges.sparkSession
    arcs = symmetrize_edges(edges, "weight")
    vertices = materialize(_index_vertices(arcs), "vertices")
    vertex_count, arc_count, total_strength, max_salts = vertices.agg(
        F.count("*"), F.sum("links"), F.sum("strength"), F.max("salts")
    ).first()
    if vertex_count == 0:
        return vertices.select("vertex", "links", F.lit(0.0).alias("score"))

    transitions = materialize(
        _build_transitions(arcs, vertices),
        "routes",
        _create_iteration_session(spark, arc_count),
    )
    teleport = (1 - damping) / vertex_count
    scores = vertices.withColumn(
        "score", teleport + damping * F.col("strength") / total_strength
    )

    def run_step(current_scores: DataFrame, step_size: float) -> DataFrame:
        return _update_scores(
            transitions,
            current_scores,
            step_size,
            damping,
            teleport,
            has_hubs=max_salts > 1,
        )

    for _ in range(_MAX_CYCLES):
        for step_size in _chebyshev_step_sizes(damping):
            scores = run_step(scores, step_size)
        scores = materialize(scores, "scores", spark)
        vertex_scores = vertices.drop("salts").join(scores, "id")
        if _has_converged(
            vertex_scores,
            run_step(scores, 1.0),
            vertex_count,
            (1 - damping) * tolerance,
        ):
            return vertex_scores.select("vertex", "links", "score")
    raise RuntimeError(f"PageRank did not reach a tolerance of {tolerance}.")


def _index_vertices(arcs: DataFrame) -> DataFrame:
    """Assign each vertex a numeric ``id`` and the number of salt buckets (``salts``) for its arcs."""
    degrees = arcs.groupBy(F.col("a").alias("vertex")).agg(
        F.count("*").alias("links"),
        F.sum("weight").alias("strength"),
        F.ceil(F.count("*") / get_rows_per_task(arcs.sparkSession))
        .cast("int")
        .alias("salts"),
    )
    return degrees.withColumn("id", F.monotonically_increasing_id())


def _build_transitions(arcs: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return each arc with its transition probability (``share``), plus one self-loop per vertex.

    The self-loop carries a vertex's current score into the next iteration.
    """
    sources = vertices.withColumnRenamed("vertex", "a")
    targets = vertices.select("vertex", "id").toDF("b", "target")
    indexed_arcs = lookup(lookup(arcs, sources, ["a"]), targets, ["b"], key_source=arcs)
    transitions = indexed_arcs.select(
        "id",
        (F.pmod(F.hash("target"), "salts") + 1).alias("salt"),
        "target",
        (F.col("weight") / F.col("strength")).alias("share"),
        F.lit(0).alias("is_loop"),
        F.lit(1).alias("target_salts"),
    )
    return transitions.union(
        vertices.select("id", F.lit(1), "id", F.lit(1.0), F.lit(1), "salts")
    )


def _create_iteration_session(spark: SparkSession, arc_count: int) -> SparkSession:
    """Create a session in which each cycle is planned once and runs as a single job.

    Sizes are known and hub vertices are salted, so adaptive execution is not needed. All iterations
    in a cycle then reuse one shuffle of the transitions and the same generated code.
    """
    required_partitions = math.ceil(arc_count / get_rows_per_task(spark))
    target_parallelism = min(
        math.ceil(arc_count / _MIN_ARCS_PER_TASK), spark.sparkContext.defaultParallelism
    )
    settings = {
        "spark.sql.shuffle.partitions": max(required_partitions, target_parallelism),
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.constraintPropagation.enabled": False,
        "spark.sql.codegen.useIdInClassName": False,
    }
    return clone_session(spark, settings)


def _chebyshev_step_sizes(damping: float) -> list[float]:
    """Return the step sizes for one cycle, alternating small and large to limit rounding error."""
    angles = [
        math.pi * (i + 0.5) / _STEPS_PER_CYCLE for i in range(_STEPS_PER_CYCLE // 2)
    ]
    return [
        1 / (1 + sign * damping * math.cos(angle))
        for angle in angles
        for sign in (1, -1)
    ]


def _update_scores(
    transitions: DataFrame,
    scores: DataFrame,
    step_size: float,
    damping: float,
    teleport: float,
    has_hubs: bool,
) -> DataFrame:
    """Apply one power iteration update, scaling the change in each score by ``step_size``."""
    if has_hubs:
        scores = scores.withColumn("salt", F.explode(F.sequence(F.lit(1), "salts")))
    coefficient = F.get(F.lit([step_size * damping, 1 - step_size]), "is_loop")
    teleport_term = F.get(F.lit([0.0, step_size * teleport]), "is_loop")
    return (
        transitions.join(
            scores.hint("shuffle_hash"), ["id", "salt"] if has_hubs else ["id"]
        )
        .groupBy("target")
        .agg(
            F.sum(coefficient * F.col("share") * F.col("score") + teleport_term),
            F.max("target_salts"),
        )
        .toDF("id", "score", "salts")
    )


def _has_converged(
    scores: DataFrame, next_scores: DataFrame, vertex_count: int, error_budget: float
) -> bool:
    """Check that every residual (the change from one power iteration step) is within its bound.

    A uniform residual causes errors proportional to the scores, and a residual proportional to the
    vertex strengths causes errors proportional to the strengths. Each component gets half of
    ``error_budget``.
    """
    min_score_per_strength = scores.agg(
        F.min(F.col("score") / F.col("strength"))
    ).scalar()
    max_residual = (
        error_budget
        / 2
        * (1 / vertex_count + min_score_per_strength * F.col("strength"))
    )
    joined_df = next_scores.select("id", F.col("score").alias("moved")).join(
        scores, "id"
    )
    [unconverged_count] = joined_df.agg(
        F.count_if(F.abs(F.col("moved") - F.col("score")) > max_residual)
    ).first()
    return unconverged_count == 0
