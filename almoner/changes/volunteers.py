"""Register, upsert, enrol and schedule volunteers."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.changes.change import (
    Change,
    apply_log,
    apply_requests,
    read_previous_outcomes,
)
from almoner.changes.counters import (
    as_newcomers,
    assign_volunteer_tier,
    enrolled_volunteers,
    with_running_counters,
)
from almoner.changes.judging import (
    accepted,
    assign_status,
    flag_duplicates,
    null_unless_accepted,
    is_accepted,
    assign_ids,
    missing,
    get_typed_requests,
)
from almoner.database import Database
from almoner.operators.frames import union_by_name
from almoner.operators.skew import flag_matches, lookup_join
from almoner.plans.volunteers.schedules import events_with_available_volunteers
from almoner.sources.scratch import materialize
from almoner.sources.warehouse import Update, Upsert, open_output, read_requests


def register_volunteers(db: Database, requests: DataFrame) -> Change:
    """Insert volunteers with a participation count of 0, without enrolling them in any campaign."""
    validated = assign_status(
        get_typed_requests(requests, "register_volunteer"), bad_value=F.col("bad_value")
    )
    registrations = as_newcomers(assign_ids(db, validated, "volunteers"))
    output_columns = null_unless_accepted(
        "volunteer_id", "name", "contact_info", "num_participated_in", "tier"
    )
    return Change(
        registrations.select("request_id", "status", *output_columns),
        Update(append={"volunteers": accepted(registrations)}),
    )


def validate_enrolments(db: Database, requests: DataFrame) -> DataFrame:
    """Assign each enrolment request a ``status`` from its volunteer-campaign pair. Counter overflow is not checked."""
    validated = assign_status(
        _flag_pairs(
            db, get_typed_requests(requests, "enroll_volunteer"), "participates_in"
        ),
        unknown_volunteer=missing("volunteer_id"),
        unknown_campaign=missing("campaign_id"),
        duplicate=F.col("linked") | F.col("repeated"),
    )
    return materialize(
        validated.select("request_id", "volunteer_id", "campaign_id", "status")
    )


def enroll_volunteers(db: Database, requests: DataFrame) -> Change:
    """Enrol volunteers in campaigns. Each outcome includes the participation count and tier as of that request.

    A request that would overflow the counter is rejected, as are duplicates of its volunteer-campaign pair.
    """
    validated = validate_enrolments(db, requests)
    with_counters = materialize(
        with_running_counters(accepted(validated), db.volunteers, "request_id")
    )
    overflowing = with_counters.where(~is_accepted())
    rejected = flag_matches(
        validated.where(~is_accepted()),
        overflowing,
        ["volunteer_id", "campaign_id"],
        "overflows",
    )
    rejected = rejected.withColumn(
        "status",
        F.when(F.col("overflows"), "counter_overflow").otherwise(F.col("status")),
    )
    outcomes = union_by_name([with_counters, rejected]).select(
        *validated.columns, *null_unless_accepted("num_participated_in", "tier")
    )
    volunteer_upsert = Upsert(
        enrolled_volunteers(db.volunteers, accepted(with_counters)), ["volunteer_id"]
    )
    return Change(
        outcomes,
        Update(
            append={"participates_in": accepted(with_counters)},
            upsert={"volunteers": volunteer_upsert},
        ),
    )


def schedule_volunteers(db: Database, requests: DataFrame) -> Change:
    """Assign volunteers to events that had at least one available volunteer before the batch.

    The assigned volunteer need not be one of those available, and scheduling conflicts are not checked.
    """
    key_columns = ["volunteer_id", "event_id"]
    typed_requests = get_typed_requests(requests, "schedule_volunteer")
    flagged = _flag_pairs(db, typed_requests, "scheduled_for")
    validated = assign_status(
        flag_matches(
            flagged,
            events_with_available_volunteers(db, typed_requests),
            "event_id",
            "staffable",
            source=typed_requests,
        ),
        unknown_event=missing("event_id"),
        nobody_available=~F.col("staffable"),
        unknown_volunteer=missing("volunteer_id"),
        duplicate=F.col("linked") | F.col("repeated"),
    )
    outcomes = materialize(validated.select("request_id", *key_columns, "status"))
    return Change(outcomes, Update(append={"scheduled_for": accepted(outcomes)}))


def upsert_volunteers(
    db: Database, requests: DataFrame, earlier: DataFrame | None = None
) -> Change:
    """Upsert full volunteer records. The tier is always derived from the saved participation count.

    The latest ``submitted_at`` wins, with ties broken by highest request id; other requests are ``superseded``.
    Pass this operation's ``earlier`` outcomes so late-arriving requests cannot overwrite newer data from past batches.
    """
    typed_requests = materialize(
        db.flag_stored(get_typed_requests(requests, "save_volunteer"), "volunteer_id")
    )
    candidates = typed_requests.where(~F.col("bad_value"))
    if earlier is not None:
        candidates = union_by_name([candidates, _filter_upserted(earlier)])
    ordering_key = F.struct("submitted_at", "request_id")
    validated = assign_status(
        lookup_join(
            typed_requests,
            candidates.groupBy("volunteer_id").agg(F.max(ordering_key).alias("latest")),
            "volunteer_id",
            "left",
        ),
        bad_value=F.col("bad_value"),
        missing_id=F.col("volunteer_id").isNull(),
        superseded=ordering_key < F.col("latest"),
        inserted=missing("volunteer_id"),
        otherwise="updated",
    )
    upserted = assign_volunteer_tier(_filter_upserted(validated))
    merged = union_by_name(
        [db.volunteers.join(upserted, "volunteer_id", "left_anti"), upserted]
    )
    outcomes = validated.select("request_id", "submitted_at", "volunteer_id", "status")
    return Change(outcomes, Update(replace={"volunteers": merged}))


def _flag_pairs(
    db: Database, typed_requests: DataFrame, relationship: str
) -> DataFrame:
    """Flag whether each key exists, and whether the pair is already stored (``linked``) or duplicated (``repeated``)."""
    key_columns = db[relationship].columns
    flagged = db.flag_stored(
        flag_duplicates(typed_requests, key_columns),
        *key_columns,
        source=typed_requests
    )
    return flag_matches(
        flagged, db.pairs(relationship), key_columns, "linked", source=typed_requests
    )


def _filter_upserted(outcomes: DataFrame) -> DataFrame:
    return outcomes.where(F.col("status").isin("inserted", "updated"))


def run_register_volunteers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Register new volunteers."""
    return apply_log(spark, data_dir, output_dir, register_volunteers, strict)


def run_enroll_volunteers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Enrol volunteers in campaigns and update their participation counts and tiers."""
    return apply_log(spark, data_dir, output_dir, enroll_volunteers, strict)


def run_schedule_volunteers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Assign volunteers to events."""
    return apply_log(spark, data_dir, output_dir, schedule_volunteers, strict)


def run_upsert_volunteers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Upsert volunteer records and report each volunteer as inserted, updated or kept."""
    warehouse = open_output(spark, data_dir, output_dir)
    job_name = "upsert_volunteers"
    operation = partial(
        upsert_volunteers, earlier=read_previous_outcomes(warehouse, job_name)
    )
    upserts = _filter_upserted(
        apply_requests(
            warehouse, read_requests(spark, data_dir), job_name, operation, strict
        )
    )
    first_upserts = upserts.groupBy("volunteer_id").agg(
        F.min_by("status", F.struct("submitted_at", "request_id")).alias("outcome")
    )
    return warehouse.database.volunteers.join(
        first_upserts, "volunteer_id", "left"
    ).fillna("kept", "outcome")
