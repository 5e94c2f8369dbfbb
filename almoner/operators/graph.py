"""Graph algorithms as iterative joins. Each iteration is materialized, so executor loss recomputes at most one."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from almoner.operators.skew import lookup_join, repeated_lookups
from almoner.sources.scratch import (
    materialize,
    materialize_if_large,
    make_iteration_materializer,
)
from almoner.sources.sizes import coalesce_if_small


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node connected to another by a ``(source, target)`` edge.

    A component's ID is an arbitrary one of its nodes. Uses randomised contraction
    (Bögeholz, Brand and Todor, 2020): each node merges into the node with the lowest hash among itself and
    its neighbours, and the resulting graph is contracted again. The graph shrinks by a constant
    factor per iteration, so even a long chain converges in O(log n) iterations.
    """
    checkpoint = make_iteration_materializer(edges.sparkSession)
    remaining_edges = coalesce_if_small(checkpoint(_to_undirected(edges)))
    contractions = []
    while not remaining_edges.isEmpty():
        representatives = coalesce_if_small(
            materialize(
                _choose_representatives(remaining_edges, seed=len(contractions))
            )
        )
        contractions.append(representatives)
        contracted = remaining_edges
        for endpoint in ("source", "target"):
            joined = lookup_join(
                contracted,
                representatives.toDF(endpoint, "leader"),
                endpoint,
                source=remaining_edges,
            )
            contracted = joined.withColumn(endpoint, F.col("leader")).drop("leader")
        remaining_edges = coalesce_if_small(checkpoint(_to_undirected(contracted)))

    components = remaining_edges.toDF("node", "component")
    for representatives in reversed(contractions):
        with_components = lookup_join(
            representatives, components.toDF("leader", "component"), "leader", "left"
        )
        components = with_components.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return components


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute weighted PageRank as ``(node, score)``, given distinct edges ``(source, target, weight)``.

    A node's score is the sum of its incoming contributions plus a base score, which spreads the teleport
    and dangling-node mass uniformly. The base score is a single scalar per iteration.
    """
    node_count = max(nodes.count(), 1)
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    damped_weight = (damping * F.col("weight") / F.col("outgoing")).alias("share")
    transitions = materialize(
        lookup_join(edges, out_weights, "source").select(
            "source", "target", damped_weight
        )
    )

    incoming = nodes.select("node", F.lit(0.0).alias("received")).limit(0)
    base_score = 1 / node_count
    checkpoint = make_iteration_materializer(nodes.sparkSession)
    with repeated_lookups(transitions, "source") as join_transitions:
        for _ in range(iterations):
            contribution = F.col("share") * (
                F.coalesce("received", F.lit(0.0)) + base_score
            )
            scored_edges = join_transitions(incoming.toDF("source", "received"))
            totals = scored_edges.groupBy(F.col("target").alias("node")).agg(
                F.sum(contribution).alias("received")
            )
            observation = Observation()
            incoming = checkpoint(
                totals.observe(observation, F.sum("received").alias("mass"))
            )
            base_score = (1 - (observation.get["mass"] or 0)) / node_count

    score = F.coalesce("received", F.lit(0.0)) + base_score
    return nodes.join(incoming, "node", "left").select("node", score.alias("score"))


def _to_undirected(edges: DataFrame) -> DataFrame:
    endpoints = F.least("source", "target").alias("source"), F.greatest(
        "source", "target"
    ).alias("target")
    return edges.where(F.col("source") != F.col("target")).select(*endpoints).distinct()


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        return F.xxhash64(node_col, F.lit(seed))

    min_hash_node = F.when(
        hash_node("source") < hash_node("target"), F.col("source")
    ).otherwise(F.col("target"))
    candidates = edges.select(
        F.explode(F.array("source", "target")).alias("node"),
        min_hash_node.alias("leader"),
    )
    parents = materialize_if_large(
        candidates.groupBy("node").agg(
            F.min_by("leader", hash_node("leader")).alias("via")
        )
    )
    # One round of pointer jumping, from each node to its parent's parent, nearly halves the iteration count.
    return lookup_join(parents, parents.toDF("via", "leader"), "via").select(
        "node", "leader"
    )
