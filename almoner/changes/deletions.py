"""Delete operations. Each table's last issued id is retained, so deleted ids are never reused."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.changes.change import Change, apply_log
from almoner.changes.judging import (
    assign_status,
    flag_duplicates,
    missing,
    get_typed_requests,
    with_reference_counts,
)
from almoner.database import Database
from almoner.model.tables import ENTITY_BY_KEY, get_child_tables
from almoner.operators.frames import union_by_name
from almoner.operators.skew import lookup_join
from almoner.session import map_concurrently
from almoner.sources.scratch import materialize
from almoner.sources.warehouse import Update

# Request kinds that only delete unreferenced records (like ON DELETE RESTRICT), by primary key column.
GUARDED_DELETIONS = {
    "event_id": "delete_event",
    "volunteer_id": "delete_volunteer",
    "donor_id": "delete_donor",
    "member_id": "delete_member",
}


def delete_campaigns(db: Database, requests: DataFrame) -> Change:
    """Delete campaigns, cascading to their deposits and links. Events, expenses, posts and counters are unchanged."""
    key = "campaign_id"
    child_tables = ["funds", "holds", "participates_in", "updates", "manages", "incurs"]
    flagged = db.flag_stored(
        flag_duplicates(get_typed_requests(requests, "delete_campaign"), [key]), key
    )
    validated = assign_status(
        with_reference_counts(db, flagged, key),
        not_found=missing(key) | F.col("repeated"),
        otherwise="deleted",
    )
    is_deleted = F.col("status") == "deleted"
    removed_counts = [
        F.when(is_deleted, F.col(name)).otherwise(0).alias(f"{name}_removed")
        for name in child_tables
    ]
    outcomes = materialize(
        validated.select("request_id", key, "status", *removed_counts)
    )

    ids_to_delete = outcomes.where(is_deleted).select(key)
    remaining = {
        name: lookup_join(db[name], ids_to_delete, key, "left_anti")
        for name in ("campaigns", *child_tables)
    }
    return Change(outcomes, Update(replace=remaining, issued_ids=db.last_ids(key)))


def delete_records(db: Database, deletions: dict[str, DataFrame]) -> Change:
    """Delete records of any entity type unless another row references them.

    ``deletions`` maps an entity's key column to requests that have a ``request_id``, a ``kind`` and that column.
    """
    outcomes_by_key = map_concurrently(
        db.spark,
        lambda key: materialize(validate_deletions(db, deletions[key], key)),
        deletions,
    )
    remaining = {}
    for key, outcomes in outcomes_by_key.items():
        table = ENTITY_BY_KEY[key].name
        ids_to_delete = outcomes.where(F.col("status") == "deleted").select(
            F.col("record_id").alias(key)
        )
        remaining[table] = db[table].join(ids_to_delete, key, "left_anti")
    return Change(
        union_by_name(outcomes_by_key.values()),
        Update(replace=remaining, issued_ids=db.last_ids(*deletions)),
    )


def delete_unreferenced(db: Database, requests: DataFrame) -> Change:
    """Delete the requested events, volunteers, donors and members if they are unreferenced."""
    return delete_records(
        db,
        {
            key: get_typed_requests(requests, kind)
            for key, kind in GUARDED_DELETIONS.items()
        },
    )


def validate_deletions(db: Database, requests: DataFrame, key: str) -> DataFrame:
    """Validate delete requests for one entity type and return their outcomes with each record's reference count."""
    child_tables = [child.name for child in get_child_tables(key)]
    flagged = db.flag_stored(flag_duplicates(requests, [key]), key)
    reference_count = (
        F.when(missing(key), 0).otherwise(sum(map(F.col, child_tables))).cast("long")
    )
    validated = assign_status(
        with_reference_counts(db, flagged, key).withColumn(
            "reference_count", reference_count
        ),
        referenced=F.col("reference_count") > 0,
        not_found=missing(key) | F.col("repeated"),
        otherwise="deleted",
    )
    return validated.select(
        "request_id", "kind", F.col(key).alias("record_id"), "status", "reference_count"
    )


def run_delete_campaigns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Delete the requested campaigns, cascading to their deposits and links."""
    return apply_log(spark, data_dir, output_dir, delete_campaigns, strict)


def run_delete_unreferenced(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Delete the requested events, volunteers, donors and members if unreferenced, and reject the other requests."""
    return apply_log(spark, data_dir, output_dir, delete_unreferenced, strict)
