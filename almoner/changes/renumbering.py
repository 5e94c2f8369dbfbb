"""Primary key updates that cascade to link tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.changes.change import Change, apply_log
from almoner.changes.judging import (
    accepted,
    assign_status,
    flag_duplicates,
    is_accepted,
    missing,
    get_typed_requests,
    with_reference_counts,
)
from almoner.database import Database
from almoner.functions.tiers import volunteer_tier
from almoner.model.tables import ENTITY_BY_KEY, get_child_tables
from almoner.operators.frames import union_by_name
from almoner.operators.skew import flag_matches, lookup_join
from almoner.session import map_concurrently
from almoner.sources.scratch import materialize
from almoner.sources.warehouse import Update

RENUMBERINGS = {
    "campaign_id": "renumber_campaign",
    "volunteer_id": "renumber_volunteer",
}


def renumber_keys(db: Database, requests_by_key: dict[str, DataFrame]) -> Change:
    """Update the primary keys of any entity tables. All requests are validated against the pre-batch state.

    ``requests_by_key`` maps an entity's key column to requests that have a ``request_id``, a ``kind``, that column
    and ``new_<column>``. A key referenced by deposits or booked expenses cannot change. If several requests
    share an old key or a new key, only the first can succeed.
    """
    outcomes_by_key = map_concurrently(
        db.spark,
        lambda key: materialize(_validate_key_changes(db, requests_by_key[key], key)),
        requests_by_key,
    )
    tables = {}
    for key, outcomes in outcomes_by_key.items():
        id_mapping = accepted(outcomes).select(F.col("old_id").alias(key), "new_id")
        cascade_tables = [
            child for child in get_child_tables(key) if child.follows_key_changes
        ]
        for name in (table.name for table in (ENTITY_BY_KEY[key], *cascade_tables)):
            joined = lookup_join(
                tables[name] if name in tables else db[name], id_mapping, key, "left"
            )
            if name == "volunteers":
                # Any update to a volunteer recomputes the tier.
                new_tier = F.when(
                    F.col("new_id").isNotNull(),
                    volunteer_tier(F.col("num_participated_in")),
                )
                joined = joined.withColumn("tier", F.coalesce(new_tier, "tier"))
            tables[name] = joined.withColumn(key, F.coalesce("new_id", key)).drop(
                "new_id"
            )
    return Change(
        union_by_name(outcomes_by_key.values()),
        Update(replace=tables, issued_ids=db.last_ids(*requests_by_key)),
    )


def cascade_key_updates(db: Database, requests: DataFrame) -> Change:
    """Renumber the requested campaigns and volunteers."""
    return renumber_keys(
        db,
        {key: get_typed_requests(requests, kind) for key, kind in RENUMBERINGS.items()},
    )


def _validate_key_changes(db: Database, requests: DataFrame, key: str) -> DataFrame:
    children = get_child_tables(key)
    cascading_ref_count = sum(
        (F.col(child.name) for child in children if child.follows_key_changes), F.lit(0)
    )
    blocking_ref_count = sum(
        (F.col(child.name) for child in children if not child.follows_key_changes),
        F.lit(0),
    )
    flagged = db.flag_stored(
        with_reference_counts(
            db, requests.withColumnRenamed(f"new_{key}", "new_id"), key
        ),
        key,
    )
    validated = materialize(
        assign_status(
            flag_matches(flagged, db.ids(key).toDF("new_id"), "new_id", "taken"),
            not_found=missing(key),
            bad_new_id=F.col("new_id").isNull() | F.col("taken"),
            blocked=blocking_ref_count > 0,
        )
    )
    candidates = flag_duplicates(
        flag_duplicates(accepted(validated), [key], "old_repeated"),
        ["new_id"],
        "new_repeated",
    )
    resolved = assign_status(
        candidates, conflict=F.col("old_repeated") | F.col("new_repeated")
    )
    outcomes = union_by_name([resolved, validated.where(~is_accepted())])
    links_rewritten = (
        F.when(is_accepted(), cascading_ref_count)
        .otherwise(0)
        .cast("long")
        .alias("links_rewritten")
    )
    return outcomes.select(
        "request_id",
        "kind",
        F.col(key).alias("old_id"),
        "new_id",
        "status",
        links_rewritten,
    )


def run_cascade_key_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Update campaign and volunteer ids and cascade the changes to the link tables."""
    return apply_log(spark, data_dir, output_dir, cascade_key_updates, strict)
