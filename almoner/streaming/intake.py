"""Streaming request ingestion. Requests are deduplicated against stored data, however late they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.changes.change import (
    OUTCOMES_SUFFIX,
    Change,
    build_update_with_outcomes,
    get_pending_requests,
)
from almoner.changes.counters import apply_participation, storing, with_running_counters
from almoner.changes.entries import add_donations
from almoner.changes.judging import accepted, is_accepted, is_kind
from almoner.changes.volunteers import validate_enrolments
from almoner.functions.times import elapsed, hours_interval
from almoner.operators.frames import union_by_name
from almoner.operators.skew import filter_by_batch_keys, lookup_join
from almoner.session import map_concurrently
from almoner.sources.scratch import materialize, materialize_if_large
from almoner.sources.warehouse import (
    Update,
    Upsert,
    Warehouse,
    open_output,
    open_source_stream,
)
from almoner.streaming.runner import process_stream

DONATION_OUTCOMES_TABLE = "add_donations" + OUTCOMES_SUFFIX
ENROLMENT_OUTCOMES_TABLE = "enroll_volunteers" + OUTCOMES_SUFFIX
VOLUNTEER_COUNTERS_TABLE = "volunteer_counters"
SETUP_REQUESTS_TABLE = "setup_requests"
SETUP_STEPS_TABLE = "setup_steps"

STEP_KINDS = ("setup_register", "setup_enroll", "setup_event")
STEP_WINDOW_HOURS = 1


def match_steps(steps: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Join setup steps to their parent ``create_campaign`` request, keeping those submitted within an hour after it."""
    parents = campaigns.where(F.col("kind") == "create_campaign").select(
        F.col("request_id").alias("parent_request_id"),
        F.col("submitted_at").alias("created_at"),
    )
    created = F.col("created_at")
    submitted = F.col("submitted_at")
    matched = lookup_join(
        steps.where(F.col("kind").isin(*STEP_KINDS)), parents, "parent_request_id"
    )
    return matched.where(
        (submitted - created).between(
            hours_interval(0), hours_interval(STEP_WINDOW_HOURS)
        )
    ).select(
        F.col("parent_request_id").alias("campaign_request_id"),
        F.col("request_id").alias("step_request_id"),
        F.col("kind").alias("step_kind"),
        elapsed(created, submitted).alias("seconds_after"),
    )


def _merge_counters(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Add the batch's new enrolments to each volunteer's stored counters, or use the batch values if none exist."""
    counter_cols = ["new_enrollments", "num_participated_in"]
    increment = F.col("new_enrollments")
    previous_df = filter_by_batch_keys(existing_df, batch_df, "volunteer_id").select(
        "volunteer_id", F.struct(*counter_cols).alias("before")
    )
    updated_cols = {
        name: F.coalesce(F.col("before")[name] + increment, name)
        for name in counter_cols
    }
    return (
        batch_df.join(previous_df, "volunteer_id", "left")
        .withColumns(updated_cols)
        .drop("before")
    )


def _stream_requests(
    warehouse: Warehouse, data_dir: str, files_per_batch: int | None, *kinds: str
) -> DataFrame:
    return open_source_stream(warehouse, data_dir, "requests", files_per_batch).where(
        is_kind(*kinds)
    )


def run_stream_donation_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_every: str | None = None,
) -> DataFrame:
    """Validate donations as they arrive, append each deposit exactly once, and quarantine the rest."""
    warehouse = open_output(spark, data_dir, output_dir)
    db = warehouse.database
    last_id = db.last_id("funds")

    def build_update(batch_df: DataFrame) -> Update:
        nonlocal last_id
        requests = materialize(batch_df, spark)
        # Track the last id across batches to avoid scanning the deposits for it each time.
        db_without_deposits = db.with_tables(
            {"funds": db.funds.limit(0)}, {"funds": last_id}
        )
        change = add_donations(
            db_without_deposits, get_pending_requests(warehouse, requests)
        )
        last_id = change.update.last_ids["funds"]
        return build_update_with_outcomes(change, requests, DONATION_OUTCOMES_TABLE)

    stream = _stream_requests(warehouse, data_dir, files_per_batch, "add_donation")
    process_stream(warehouse, "donation_intake", stream, build_update, poll_every)
    return accepted(warehouse.table(DONATION_OUTCOMES_TABLE)).drop("status")


def run_stream_volunteer_counters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_every: str | None = None,
) -> DataFrame:
    """Enrol volunteers as requests arrive, and update their counters and tiers.

    The outcomes table is shared with ``enroll_volunteers``, so neither job reprocesses a request that the other has
    handled. Results must not depend on arrival order, so an overflowing enrolment is recorded rather than rejected.
    """
    warehouse = open_output(spark, data_dir, output_dir)
    join_keys = {
        "volunteers": "volunteer_id",
        "campaigns": "campaign_id",
        "participates_in": ["volunteer_id", "campaign_id"],
    }

    def build_update(batch_df: DataFrame) -> Update:
        requests, db = materialize(batch_df, spark), warehouse.database
        db = db.with_tables(
            map_concurrently(
                spark,
                lambda name: materialize(
                    filter_by_batch_keys(db[name], requests, join_keys[name])
                ),
                join_keys,
            )
        )
        validated = validate_enrolments(db, get_pending_requests(warehouse, requests))
        enrolments = accepted(validated)
        accepted_outcomes = with_running_counters(
            enrolments, db.volunteers, "request_id"
        ).withColumn("status", F.lit("accepted"))
        outcomes = union_by_name(
            [validated.where(~is_accepted()), accepted_outcomes]
        ).select(*validated.columns, "num_participated_in", "tier")

        updated_volunteers = materialize(
            apply_participation(db.volunteers, enrolments).where(
                F.col("new_enrollments") > 0
            )
        )
        links_update = Update(
            append={"participates_in": enrolments.sortWithinPartitions("volunteer_id")}
        )
        counters = updated_volunteers.select(
            "volunteer_id", "new_enrollments", "num_participated_in", "tier"
        )
        counters = Upsert(
            _merge_counters(
                warehouse.table(VOLUNTEER_COUNTERS_TABLE, like=counters), counters
            ),
            ["volunteer_id"],
        )
        change = Change(outcomes, storing(updated_volunteers) | links_update)
        return build_update_with_outcomes(
            change, requests, ENROLMENT_OUTCOMES_TABLE
        ) | Update(upsert={VOLUNTEER_COUNTERS_TABLE: counters})

    stream = _stream_requests(warehouse, data_dir, files_per_batch, "enroll_volunteer")
    process_stream(
        warehouse, VOLUNTEER_COUNTERS_TABLE, stream, build_update, poll_every
    )
    return warehouse.table(VOLUNTEER_COUNTERS_TABLE)


def run_stream_setup_steps(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_every: str | None = None,
) -> DataFrame:
    """Join new campaigns to their setup steps, regardless of arrival order.

    A campaign with no steps gets a placeholder row with null step columns, which is deleted when a step arrives.
    """
    warehouse = open_output(spark, data_dir, output_dir)

    def build_update(batch_df: DataFrame) -> Update:
        # A campaign request and its steps share a setup key, so only the history for this batch's keys is read.
        setup_key = F.when(is_kind("create_campaign"), F.col("request_id")).otherwise(
            F.col("parent_request_id")
        )
        new_requests = materialize(
            batch_df.withColumn("setup", setup_key).dropna(subset="setup").distinct(),
            spark,
        )
        history = new_requests.limit(0)
        if SETUP_REQUESTS_TABLE in warehouse:
            history = materialize(
                filter_by_batch_keys(
                    warehouse.table(SETUP_REQUESTS_TABLE), new_requests, "setup"
                )
            )
            new_requests = materialize(
                new_requests.join(history, "request_id", "left_anti")
            )
        new_step_matches = match_steps(
            new_requests, union_by_name([history, new_requests])
        )
        pending_step_matches = match_steps(history, new_requests)
        matches = materialize_if_large(
            union_by_name([new_step_matches, pending_step_matches])
        )

        null_step_id = F.lit(None).cast("long").alias("step_request_id")
        matched_keys = matches.select("campaign_request_id", null_step_id).distinct()
        new_campaigns = (
            new_requests.where(F.col("kind") == "create_campaign")
            .select("request_id")
            .toDF("campaign_request_id")
        )
        upserts_df = union_by_name(
            [
                matches,
                new_campaigns.join(matched_keys, "campaign_request_id", "left_anti"),
            ]
        )
        return Update(
            append={SETUP_REQUESTS_TABLE: new_requests.sortWithinPartitions("setup")},
            upsert={
                SETUP_STEPS_TABLE: Upsert(
                    upserts_df, matched_keys.columns, matched_keys
                )
            },
        )

    stream = _stream_requests(
        warehouse, data_dir, files_per_batch, "create_campaign", *STEP_KINDS
    )
    stream = stream.select("request_id", "submitted_at", "kind", "parent_request_id")
    process_stream(warehouse, SETUP_STEPS_TABLE, stream, build_update, poll_every)
    return warehouse.table(SETUP_STEPS_TABLE)
