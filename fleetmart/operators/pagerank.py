"""Weighted PageRank by power iteration."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmart.operators.joins import salted_join
from fleetmart.operators.rows import sum_columns, union_all
from fleetmart.operators.skew import find_hot_keys
from fleetmart.sources.scratch import RollingCheckpoint, materialize

_STEPS_PER_STORE = 6


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute a `score` per `node` from edges with a `source`, `target` and positive `weight`.

    The random walk follows an edge with probability `damping`. Otherwise, or at a dangling node, it
    teleports to a random node. Each iteration shrinks the error by at least that factor, so the
    change over a few iterations bounds it. Iteration stops once the L1 error is within `tolerance`.
    `edges` is read several times and should be materialized.
    """
    nodes = edges.select(F.explode(F.array(_id("source"), _id("target"))).alias("node"))
    nodes = materialize(nodes.distinct())
    uniform_prob = 1 / max(nodes.count(), 1)
    transitions = materialize(_moves(edges, nodes, uniform_prob))
    hot_keys = find_hot_keys(transitions, ["node"])
    teleport_scores = nodes.withColumn("score", F.lit((1 - damping) * uniform_prob))
    contribution = (damping * F.col("score") * F.col("chance")).alias("score")

    def compute_contributions(scores: DataFrame) -> DataFrame:
        joined = salted_join(transitions, scores, ["node"], "inner", hot_keys)
        return teleport_scores.union(joined.select("target", contribution))

    checkpoint = RollingCheckpoint(edges.sparkSession)
    contraction = damping**_STEPS_PER_STORE
    scores, error = nodes.withColumn("score", F.lit(uniform_prob)), 2.0
    while error > tolerance:
        previous_scores = scores.withColumnRenamed("score", "before")
        for _ in range(_STEPS_PER_STORE - 1):
            scores = (
                compute_contributions(scores)
                .groupBy("node")
                .agg(*sum_columns(["score"]))
            )
        grouped = union_all([compute_contributions(scores), previous_scores]).groupBy(
            "node"
        )
        checkpointed = checkpoint.store(grouped.agg(*sum_columns(["score", "before"])))
        delta = (
            checkpointed.agg(F.sum(F.abs(F.col("score") - F.col("before")))).first()[0]
            or 0.0
        )
        # Dropping the virtual node (under half of the total score) can increase the error up to 4x.
        scores, error = checkpointed.drop("before"), 4 * delta * contraction / (
            1 - contraction
        )

    real_nodes = scores.select(F.col("node.id").alias("node"), "score").dropna(
        subset="node"
    )
    return real_nodes.withColumn(
        "score", F.col("score") / real_nodes.select(F.sum("score")).scalar()
    )


def _id(node: Column | str) -> Column:
    """Wrap a node ID in a struct so that the virtual node's null ID works as a join key."""
    return F.named_struct(F.lit("id"), node)


def _moves(edges: DataFrame, nodes: DataFrame, uniform_prob: float) -> DataFrame:
    """Return the transition probability (`chance`) from each `node` to each of its targets.

    Dangling nodes link to a virtual node that links to all nodes. This preserves the relative
    scores and keeps their sum at one without a global aggregation in every iteration.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    transitions = salted_join(edges, out_weights, ["source"]).select(
        _id("source").alias("node"),
        _id("target").alias("target"),
        (F.col("weight") / F.col("outflow")).alias("chance"),
    )
    virtual_id = _id(F.lit(None).cast(edges.schema["source"].dataType))
    dangling_nodes = nodes.join(
        out_weights, F.col("node.id") == F.col("source"), "left_anti"
    )
    to_virtual = dangling_nodes.select("node", virtual_id, F.lit(1.0))
    return transitions.union(to_virtual).union(
        nodes.select(virtual_id, "node", F.lit(uniform_prob))
    )
