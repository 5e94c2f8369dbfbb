"""Final table state after a replay, built in one pass from the existing rows and the successful requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.changes.counters import (
    after_enrolments,
    as_newcomers,
    assign_volunteer_tier,
    storing,
)
from almoner.changes.entries import with_zero_fundraised_amount
from almoner.changes.judging import is_kind
from almoner.changes.replay.timeline import Timeline, make_record_id
from almoner.changes.replay.volunteers import (
    EDIT_KINDS,
    ENROLL_KINDS,
    REGISTER_KINDS,
    SCHEDULE_KINDS,
)
from almoner.database import Database
from almoner.functions.logic import is_true
from almoner.functions.tiers import volunteer_tier
from almoner.operators.frames import union_by_name
from almoner.operators.skew import flag_matches, lookup_join
from almoner.sources.scratch import materialize, materialize_if_large
from almoner.sources.warehouse import Update

CAMPAIGN_KEY_CHANGE_KINDS = {"delete_campaign", "renumber_campaign"}

# Request kinds that modify each table's existing rows. A table is rewritten only if such a request succeeded.
REWRITTEN_BY = {
    **dict.fromkeys(
        ["campaigns", "holds", "manages", "updates"], CAMPAIGN_KEY_CHANGE_KINDS
    ),
    **dict.fromkeys(["funds", "incurs"], {"delete_campaign"}),
    "participates_in": {*CAMPAIGN_KEY_CHANGE_KINDS, "renumber_volunteer"},
    "scheduled_for": {"renumber_volunteer"},
    "volunteers": {*REGISTER_KINDS, *ENROLL_KINDS, *EDIT_KINDS},
    "org_events": {"delete_event"},
    "donors": {"delete_donor"},
    "members": {"delete_member"},
}


def build_table_updates(
    db: Database,
    applied: DataFrame,
    campaign_timeline: Timeline,
    volunteer_timeline: Timeline,
) -> Update:
    """Build table updates from ``applied``, the successful requests with their fields, ids and target records."""

    def filter_by_kind(*kinds: str) -> DataFrame:
        return applied.where(is_kind(*kinds))

    def exclude_deleted(df: DataFrame, kind: str, key: str) -> DataFrame:
        return df.join(
            materialize_if_large(filter_by_kind(kind).select(key)), key, "left_anti"
        )

    campaign_tables = ("campaigns", "funds", "incurs", "holds", "manages", "updates")
    retained_rows = {
        **{name: campaign_timeline.carry_stored(db[name]) for name in campaign_tables},
        "participates_in": volunteer_timeline.carry_stored(
            campaign_timeline.carry_stored(db.participates_in)
        ),
        "scheduled_for": volunteer_timeline.carry_stored(db.scheduled_for),
        "org_events": exclude_deleted(db.org_events, "delete_event", "event_id"),
        "donors": exclude_deleted(db.donors, "delete_donor", "donor_id"),
        "members": exclude_deleted(db.members, "delete_member", "member_id"),
    }

    events = filter_by_kind("add_event", "setup_event")
    expenses = filter_by_kind("create_campaign", "add_expense")
    new_rows = {
        "campaigns": campaign_timeline.carry_new(
            filter_by_kind("create_campaign").withColumn("cost", F.col("amount")),
            "campaign",
        ),
        "funds": campaign_timeline.carry_new(
            filter_by_kind("add_donation"), "campaign"
        ),
        "expenses": expenses,
        "incurs": campaign_timeline.carry_new(expenses, "campaign"),
        "org_events": exclude_deleted(
            with_zero_fundraised_amount(events), "delete_event", "event_id"
        ),
        "holds": campaign_timeline.carry_new(events, "campaign"),
        "participates_in": volunteer_timeline.carry_new(
            campaign_timeline.carry_new(filter_by_kind(*ENROLL_KINDS), "campaign"),
            "volunteer",
        ),
        "scheduled_for": volunteer_timeline.carry_new(
            filter_by_kind(*SCHEDULE_KINDS), "volunteer"
        ),
    }

    applied_kinds = set(applied.agg(F.collect_set("kind")).first()[0])
    update = Update(
        replace={
            name: df
            for name, df in retained_rows.items()
            if applied_kinds & REWRITTEN_BY[name]
        },
        append=new_rows,
    )
    if applied_kinds & REWRITTEN_BY["volunteers"]:
        update |= storing(
            materialize(_build_volunteers_table(db, applied, volunteer_timeline)),
            whole_table=True,
        )
    return update


def _build_volunteers_table(
    db: Database, applied: DataFrame, timeline: Timeline
) -> DataFrame:
    """Return the latest version of each volunteer, with subsequent enrolments added to the participation count."""
    upserts = union_by_name(
        [
            as_newcomers(applied.where(is_kind(*REGISTER_KINDS))),
            applied.where(is_kind("save_volunteer")),
        ]
    )
    latest_upsert_ids = materialize_if_large(
        upserts.groupBy("volunteer").agg(F.max("request_id").alias("saved"))
    )
    latest_upserts = upserts.join(
        latest_upsert_ids.select(F.col("saved").alias("request_id")), "request_id"
    )
    existing = db.volunteers.withColumn("volunteer", make_record_id("volunteer_id"))
    retained = existing.join(latest_upsert_ids, "volunteer", "left_anti")

    renumbered = materialize_if_large(
        applied.where(is_kind("renumber_volunteer")).select("volunteer").distinct()
    )
    tier = F.when(
        F.col("renumbered"), volunteer_tier(F.col("num_participated_in"))
    ).otherwise(F.col("tier"))
    retained = flag_matches(retained, renumbered, "volunteer", "renumbered").withColumn(
        "tier", tier
    )
    current = timeline.carry_new(
        union_by_name([retained, assign_volunteer_tier(latest_upserts)]), "volunteer"
    )

    enrolments = lookup_join(
        applied.where(is_kind(*ENROLL_KINDS)), latest_upsert_ids, "volunteer", "left"
    )
    uncounted = timeline.carry_new(
        enrolments.where(~is_true(F.col("request_id") < F.col("saved"))), "volunteer"
    )
    return after_enrolments(current.select(db.volunteers.columns), uncounted)
