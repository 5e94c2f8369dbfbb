"""Resolution of campaign, transaction and donor requests.

These requests have a circular dependency: a donation requires its campaign and donor, blocks changes to the
campaign's id and blocks deletion of the donor, while deleting the campaign removes that reference to the donor.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.changes.change import is_successful
from almoner.changes.judging import accepted, assign_status, is_kind, missing
from almoner.changes.replay.timeline import (
    Timeline,
    flag_within_intervals,
    make_record_id,
    validate_until_converged,
)
from almoner.database import Database
from almoner.functions.logic import is_true
from almoner.operators.frames import union_by_name
from almoner.operators.skew import flag_matches, lookup_join
from almoner.plans.facts import apply_key_filter
from almoner.session import call_concurrently
from almoner.sources.scratch import materialize, materialize_if_large

KEY = "campaign_id"
KEY_CHANGE_KINDS = ("create_campaign", "renumber_campaign", "delete_campaign")
TRANSACTION_KINDS = ("add_donation", "add_expense")
KINDS = (*KEY_CHANGE_KINDS, *TRANSACTION_KINDS, "delete_donor")


def settle_campaigns(db: Database, requests: DataFrame) -> DataFrame:
    """Return the outcome of each request. A ``create_campaign`` request must have its id in ``new_campaign_id``."""
    columns = ["request_id", "kind", "bad_value", KEY, "new_campaign_id", "donor_id"]
    requests = requests.select(columns)
    key_change_ids = requests.where(is_kind(*KEY_CHANGE_KINDS)).select(
        "kind", F.explode(F.array(KEY, "new_campaign_id")).alias(KEY)
    )
    target_ids, donors_to_delete = call_concurrently(
        db.spark,
        lambda: materialize(
            key_change_ids.groupBy(KEY).agg(
                F.some(is_kind("delete_campaign")).alias("deleting")
            )
        ),
        lambda: materialize(
            requests.where(is_kind("delete_donor")).select("donor_id").distinct()
        ),
    )
    ids_with_transactions = union_by_name([db.funds.select(KEY), db.incurs.select(KEY)])
    blocked_ids, donor_campaigns = call_concurrently(
        db.spark,
        lambda: materialize(
            apply_key_filter(ids_with_transactions, KEY, target_ids).distinct()
        ),
        lambda: materialize(
            apply_key_filter(db.funds, "donor_id", donors_to_delete)
            .select("donor_id", KEY)
            .distinct()
        ),
    )
    # An existing campaign with transactions cannot be renumbered, so its id is stable unless the log tries to delete it.
    stable_ids = (
        target_ids.where(~F.col("deleting"))
        .join(blocked_ids, KEY, "left_semi")
        .join(db.ids(KEY), KEY, "left_semi")
    )
    mutable_ids = materialize(
        target_ids.join(stable_ids.select(KEY), KEY, "left_anti").select(KEY)
    )
    # Most donations reference a campaign and a donor that no request in the log can renumber or delete.
    flagged = flag_matches(
        flag_matches(requests, mutable_ids, KEY, "moved"),
        donors_to_delete,
        "donor_id",
        "doomed",
        requests,
    )
    classified = flagged.select(
        *columns,
        (~is_kind(*TRANSACTION_KINDS) | F.col("moved") | F.col("doomed")).alias(
            "entangled"
        )
    )
    classified = materialize(db.flag_stored(classified, "donor_id", source=requests))

    def validate_requests(
        requests: DataFrame, estimated_outcomes: DataFrame, timeline: Timeline
    ) -> DataFrame:
        successes = estimated_outcomes.where(is_successful())
        resolved = materialize(_flag_missing_donors(requests, successes))
        transaction_outcomes = _validate_transactions(
            resolved.where(is_kind(*TRANSACTION_KINDS))
        )
        transactions = union_by_name(
            [
                accepted(transaction_outcomes).where("entangled"),
                successes.where(is_kind("create_campaign")),
            ]
        )
        transactions = transactions.select(
            "record", "donor_id", F.col("request_id").alias("since")
        )
        key_change_outcomes = _validate_key_changes(
            resolved.where(is_kind(*KEY_CHANGE_KINDS)),
            union_by_name([transactions, timeline.spans(blocked_ids)]),
        )
        reference_intervals = union_by_name(
            [
                timeline.with_end(
                    apply_key_filter(transactions, "donor_id", donors_to_delete)
                ),
                timeline.spans(donor_campaigns),
            ]
        )
        donor_outcomes = assign_status(
            flag_within_intervals(
                resolved.where(is_kind("delete_donor")),
                reference_intervals,
                "donor_id",
                "in_use",
            ),
            not_found=F.col("no_donor"),
            referenced=F.col("in_use"),
            otherwise="deleted",
        )
        return union_by_name(
            [transaction_outcomes, key_change_outcomes, donor_outcomes]
        )

    return validate_until_converged(db, classified, KEY, validate_requests)


def _flag_missing_donors(requests: DataFrame, successes: DataFrame) -> DataFrame:
    deleted_donors = (
        successes.where(is_kind("delete_donor"))
        .groupBy("donor_id")
        .agg(F.min("request_id").alias("gone"))
    )
    is_donor_missing = missing("donor_id") | is_true(
        F.col("gone") < F.col("request_id")
    )
    joined = lookup_join(
        requests, materialize_if_large(deleted_donors), "donor_id", "left"
    )
    return joined.withColumn("no_donor", is_donor_missing).drop("gone")


def _validate_transactions(requests: DataFrame) -> DataFrame:
    return assign_status(
        requests,
        bad_value=F.col("bad_value"),
        unknown_campaign=F.col("record").isNull()
        & (F.col(KEY).isNotNull() | is_kind("add_expense")),
        unknown_donor=F.col("donor_id").isNotNull() & F.col("no_donor"),
    )


def _validate_key_changes(requests: DataFrame, transactions: DataFrame) -> DataFrame:
    is_create = is_kind("create_campaign")
    is_renumber = is_kind("renumber_campaign")
    old_id = F.col(KEY)
    new_id = F.col("new_campaign_id")
    record_exists = F.col("record").isNotNull()
    has_transactions = is_true(F.col("pinned") < F.col("request_id"))
    validated = assign_status(
        lookup_join(
            requests,
            transactions.groupBy("record").agg(F.min("since").alias("pinned")),
            "record",
            "left",
        ),
        bad_value=F.col("bad_value"),
        id_taken=is_create & F.col("occupant").isNotNull(),
        not_found=~is_create & ~record_exists,
        bad_new_id=is_renumber & (new_id.isNull() | F.col("occupant").isNotNull()),
        blocked=is_renumber & has_transactions,
        deleted=is_kind("delete_campaign"),
    )
    record_id = F.when(
        is_create, make_record_id("new_campaign_id", "request_id")
    ).otherwise(F.col("record"))
    return validated.withColumns(
        {
            "record": record_id,
            "old_id": old_id,
            "new_id": new_id,
            "emptied_id": F.when(is_successful() | is_kind("delete_campaign"), old_id),
            "filled_id": F.when(
                is_successful()
                | (record_exists & ~has_transactions & (old_id != new_id)),
                new_id,
            ),
        }
    )
