"""Graph algorithms implemented as iterative joins, with an iteration count logarithmic in the graph's depth.

Each iteration is materialized in the shared directory, so losing an executor costs at most the current iteration.
Neighbours are only reduced with aggregates that combine map-side, so a high-degree node never has to fit in one task.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.operators.joins import join_skewed
from ticketloom.workspace import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each `node` that has an edge to another node with its connected `component`.

    `input_edges` has the columns `source` and `target` and is treated as undirected. Each iteration merges every
    node into the node with the lowest seeded hash within two hops, and contracts the graph accordingly
    (Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions", 2018).
    """
    contractions = []
    edges = materialize(_symmetrize_edges(input_edges), "edges")
    for seed in count():
        if edges.isEmpty():
            break
        contraction = materialize(
            _min_label_within_two_hops(edges, seed), "contraction"
        )
        contractions.append(contraction)
        for endpoint in ("source", "target"):
            edges = _relabel(edges, endpoint, contraction)
        edges = materialize(
            edges.filter(F.col("source") != F.col("target")).distinct(), "edges"
        )

    labels = edges.toDF("node", "component")
    for contraction in reversed(contractions):
        labels = _relabel(contraction, "component", labels)
    return labels


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in `column` with its component from `labels`, leaving unmatched nodes unchanged."""
    labelled = join_skewed(df, labels.toDF(column, "label"), [column], "left")
    return labelled.withColumn(column, F.coalesce("label", column)).drop("label")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    forward = F.struct("source", "target")
    reverse = F.struct(F.col("target").alias("source"), F.col("source").alias("target"))
    return (
        edges.filter(F.col("source") != F.col("target"))
        .select(F.inline(F.array(forward, reverse)))
        .distinct()
    )


def _min_label_within_two_hops(edges: DataFrame, seed: int) -> DataFrame:
    hashed_endpoints = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("draw"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in ("source", "target")
    ]
    one_hop_min = edges.groupBy("target").agg(
        F.min(F.least(*hashed_endpoints)).alias("lowest")
    )
    return (
        join_skewed(edges, one_hop_min, ["target"])
        .groupBy(F.col("source").alias("node"))
        .agg(F.min("lowest")["node"].alias("component"))
    )


def find_roots(parents: DataFrame) -> DataFrame:
    """Find the `root` of each `node` in a forest, with the number of `steps` to it and the total path `length`.

    `parents` has one row per non-root node: `node`, `parent` and the edge's `length`. It must be acyclic.
    Uses pointer jumping: each iteration replaces a node's pointer with its current ancestor's pointer, doubling
    the distance covered. Only nodes that have not yet reached a root are updated in the next iteration.
    """
    pending = parents.select(
        "node",
        F.col("parent").alias("root"),
        F.lit(1).alias("steps"),
        "length",
        F.lit(False).alias("arrived"),
    )
    resolved = pending.filter(F.lit(False))
    ancestor = F.col("above")
    while not pending.isEmpty():
        pointers = resolved.unionByName(pending).select(
            F.col("node").alias("root"), F.struct("*").alias("above")
        )
        updated = materialize(
            join_skewed(pending, pointers, ["root"], "left").select(
                "node",
                F.coalesce(ancestor["root"], "root").alias("root"),
                (F.col("steps") + F.zeroifnull(ancestor["steps"])).alias("steps"),
                (F.col("length") + F.zeroifnull(ancestor["length"])).alias("length"),
                (ancestor.isNull() | ancestor["arrived"]).alias("arrived"),
            ),
            "ancestors",
        )
        resolved = resolved.unionByName(updated.filter("arrived"))
        pending = updated.filter(~F.col("arrived"))
    return resolved.drop("arrived")
