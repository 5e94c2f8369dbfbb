"""Chains of key changes, in which each request's old id is the previous request's new id.

Plain iteration would resolve a chain one request at a time. Instead, chains are found once, in a logarithmic
number of steps, and an iteration's outcome for one request is propagated to the rest of its chain as an estimate.
That estimate is validated like any other, so it can affect the number of iterations but never the result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.changes.change import is_successful
from almoner.operators.graph import connected_components
from almoner.operators.ordering import max_before
from almoner.operators.skew import lookup_join
from almoner.sources.scratch import materialize


def find_chains(requests: DataFrame, key: str) -> DataFrame | None:
    """Return ``(request_id, chain)`` for each chained key change, or None if no chain has at least three requests."""
    old_id, new_id = F.col(key), F.col(f"new_{key}")
    id_refs = requests.where(old_id != new_id).unpivot(
        "request_id", [old_id, new_id], "side", "id"
    )
    with_previous = max_before(
        id_refs,
        ["id"],
        ["request_id"],
        source=id_refs,
        previous=F.struct("request_id", "side"),
    )
    successors = with_previous.where(
        (F.col("side") == key) & (F.col("previous.side") != key)
    )
    edges = successors.select(
        F.col("previous.request_id").alias("source"),
        F.col("request_id").alias("target"),
    )
    if (
        edges.select(F.explode(F.array("source", "target")))
        .groupBy("col")
        .count()
        .where("count > 1")
        .isEmpty()
    ):
        return None
    return materialize(connected_components(edges).toDF("request_id", "chain"))


def propagate_along_chains(
    outcomes: DataFrame, changed: DataFrame, chains: DataFrame
) -> DataFrame:
    """Propagate each chain's first changed outcome, assuming later requests act on the record that has its new id."""
    new_id_owner = (
        F.when(is_successful(), F.col("record"))
        .otherwise(F.col("occupant"))
        .alias("holder")
    )
    changed_outcomes = outcomes.join(chains, "request_id").join(
        changed, "request_id", "left_semi"
    )
    first_changes = changed_outcomes.groupBy("chain").agg(
        F.min(F.struct("request_id", new_id_owner)).alias("first")
    )
    downstream = lookup_join(chains, first_changes, "chain").where(
        F.col("request_id") > F.col("first.request_id")
    )

    has_owner = F.col("first.holder").isNotNull()
    estimates = {
        "status": F.when(has_owner, "accepted").otherwise("not_found"),
        "record": F.col("first.holder"),
        "emptied_id": F.col("old_id"),
        "filled_id": F.when(has_owner, F.col("new_id")),
    }
    joined = outcomes.join(
        downstream.select("request_id", "first"), "request_id", "left"
    )
    updates = {
        name: F.when(F.isnull("first"), F.col(name)).otherwise(value)
        for name, value in estimates.items()
    }
    return materialize(joined.withColumns(updates).drop("first"))
