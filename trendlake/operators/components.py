"""Connected components of an undirected graph, implemented with joins and aggregations."""

import itertools
from collections.abc import Hashable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.operators.joins import lookup
from trendlake.operators.sizing import fits_broadcast
from trendlake.scratch import materialize
from trendlake.session import get_rows_per_task


def symmetrize_edges(edges: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each edge ``(a, b)`` in both directions, keeping ``extra_cols``."""
    return edges.select(
        F.stack(F.lit(2), "a", "b", "b", "a").alias("a", "b"), *extra_cols
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``vertex`` of the materialized edges ``(a, b)`` with its ``component``.

    A component is identified by one of its vertices. Uses randomized contraction (Boegeholz, Brand
    and Todor, 2020): each vertex merges into the vertex with the smallest hash in its neighborhood,
    with a new hash in every iteration. The graph shrinks by a constant factor each time, so even a
    long chain needs only logarithmically many iterations. Overhead would dominate the last ones, so
    a small enough remaining graph is finished with union-find in a single task.
    """
    directed_edges = symmetrize_edges(edges)
    labels = None
    for iteration in itertools.count():
        min_hash_vertex = F.min(
            F.least(_vertex_hash_key("a", iteration), _vertex_hash_key("b", iteration))
        )["vertex"]
        representatives = materialize(
            directed_edges.groupBy("a").agg(min_hash_vertex.alias("leader")), "leaders"
        )
        if labels is None:
            labels = representatives.toDF("vertex", "component")
        else:
            labels = _relabel(labels, "component", representatives)
            if not fits_broadcast(representatives):
                labels = materialize(labels, "labels")
        contracted = _relabel(
            _relabel(directed_edges, "a", representatives),
            "b",
            representatives,
            key_source=directed_edges,
        )
        directed_edges = materialize(contracted.filter("a != b").distinct(), "arcs")
        if (num_edges := directed_edges.count()) == 0:
            return labels
        if num_edges <= get_rows_per_task(edges.sparkSession):
            return _relabel(labels, "component", _run_union_find(directed_edges))


def _run_union_find(edges: DataFrame) -> DataFrame:
    """Map each vertex to its union-find root. The edges must fit in a single task."""

    def compute_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents, schema = {}, None

        def find_root(vertex: Hashable) -> Hashable:
            while (parent := parents.setdefault(vertex, vertex)) != vertex:
                parents[vertex], vertex = parents[parent], parents[parent]
            return vertex

        for batch in batches:
            schema = batch.schema
            for a, b in zip(*batch.to_pydict().values(), strict=True):
                parents[find_root(a)] = find_root(b)
        if parents:
            yield pa.record_batch(
                [list(parents), list(map(find_root, parents))], schema=schema
            )

    return materialize(
        edges.coalesce(1).mapInArrow(compute_roots, edges.schema), "leaders"
    )


def _vertex_hash_key(vertex_col: str, iteration: int) -> Column:
    return F.struct(
        F.xxhash64(F.lit(iteration), vertex_col).alias("hash"),
        F.col(vertex_col).alias("vertex"),
    )


def _relabel(
    df: DataFrame,
    column: str,
    representatives: DataFrame,
    key_source: DataFrame | None = None,
) -> DataFrame:
    joined = lookup(
        df, representatives.toDF(column, "_leader"), [column], key_source=key_source
    )
    return joined.withColumn(column, F.coalesce("_leader", column)).drop("_leader")
