"""Connected components of an edge list, using randomized contraction (Bögeholz, Brand and Todor 2020)."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veilframe.operators.joins import salted_join
from veilframe.runtime import checkpoint

TASK_LINKS = 1_000_000


def _label_components_locally(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edges = np.hstack(
        [
            np.empty((2, 0), np.int64),
            *(np.stack([batch["a"], batch["b"]]) for batch in batches),
        ]
    )
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        endpoints = roots[endpoints]
    yield pa.record_batch({"node": nodes, "component": nodes[roots]})


def connected_components(
    edges: DataFrame, *, task_links: int = TASK_LINKS, seed: int = 0
) -> DataFrame:
    """Label each ``node`` of the edges (``a``, ``b``) with its ``component``: the smallest node reachable from it.

    Each round merges every node into the neighbour with the smallest hash. This shrinks any graph, including long
    chains, by a constant factor in expectation. Joins are salted by degree to handle skew from high-degree nodes. Once
    at most ``task_links`` edges remain, a single task finishes. Neither that limit nor ``seed`` affects the result.
    """
    edges = checkpoint(edges.select("a", "b"))
    if edges.count() <= task_links:
        return checkpoint(
            edges.repartition(1).mapInArrow(
                _label_components_locally, "node long, component long"
            )
        )

    adjacency = edges.selectExpr(
        "inline(array(struct(a AS node, b AS other), struct(b AS node, a AS other)))"
    )
    ranks = [
        F.expr(f"struct(xxhash64({seed}, {column}) AS rank, {column} AS hook)")
        for column in ("node", "other")
    ]
    parents = checkpoint(
        adjacency.groupBy("node").agg(
            F.min(F.least(*ranks))["hook"].alias("hook"), F.count("*").alias("n")
        )
    )
    for _ in ("a", "b"):
        edges = salted_join(edges.toDF("node", "other"), parents, ["node"]).select(
            "other", "hook"
        )
    contracted = edges.filter("other != hook").selectExpr(
        "least(other, hook) AS a", "greatest(other, hook) AS b"
    )
    labels = connected_components(
        contracted.distinct(), task_links=task_links, seed=seed + 1
    ).toDF("hook", "group")

    supernodes = parents.groupBy("hook").agg(
        F.min("node").alias("least"), F.count("*").alias("n")
    )
    supernodes = checkpoint(
        supernodes.join(labels, "hook", "left").withColumn(
            "group", F.coalesce("group", "hook")
        )
    )
    groups = checkpoint(
        supernodes.groupBy("group").agg(
            F.min("least").alias("component"), F.count("*").alias("stars")
        )
    )
    supernodes = checkpoint(
        salted_join(supernodes, groups, ["group"], size="stars").select(
            "hook", "component", "n"
        )
    )
    return checkpoint(
        salted_join(parents.select("node", "hook"), supernodes, ["hook"]).select(
            "node", "component"
        )
    )
