"""Resolve volunteer requests once the campaign timeline is known.

These requests also have circular dependencies: enrolments and shifts require the volunteer to exist and block
their deletion, and each shift can leave an event with no available volunteers for the next request.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.changes.change import is_successful
from almoner.changes.judging import accepted, assign_status, is_kind
from almoner.changes.replay.timeline import (
    AFTER_LOG,
    BEFORE_LOG,
    Timeline,
    flag_within_intervals,
    make_record_id,
    validate_until_converged,
)
from almoner.database import Database
from almoner.functions.logic import is_true
from almoner.operators.frames import repeat_rows, union_by_name
from almoner.operators.ordering import with_group_position
from almoner.operators.skew import flag_matches, lookup_join
from almoner.plans.facts import apply_key_filter
from almoner.session import call_concurrently
from almoner.sources.scratch import (
    materialize,
    materialize_partitions,
    materialize_if_large,
)

KEY = "volunteer_id"
REGISTER_KINDS = ("register_volunteer", "setup_register")
ENROLL_KINDS = ("enroll_volunteer", "setup_enroll")
SCHEDULE_KINDS = ("schedule_volunteer", "setup_schedule")
KEY_CHANGE_KINDS = ("renumber_volunteer", "delete_volunteer")
EDIT_KINDS = ("save_volunteer", *KEY_CHANGE_KINDS)


def resolve_volunteer_requests(
    db: Database, requests: DataFrame, stored_enrolments: DataFrame, holds: DataFrame
) -> DataFrame:
    """Validate volunteer requests and return their verdicts.

    ``requests`` must include the columns from earlier stages: ``no_parent``, ``no_event``,
    ``new_volunteer_id`` for registrations, and ``campaign`` and its end, ``until``, for enrolments.
    ``stored_enrolments`` and ``holds`` (all campaign-event links) must each include ``campaign``,
    ``since`` and ``until``.
    """
    input_columns = [
        "bad_value",
        "no_parent",
        "no_event",
        "new_volunteer_id",
        "event_id",
        "campaign",
        "campaign_id",
        "until",
    ]
    requests = materialize(requests.select("request_id", "kind", KEY, *input_columns))
    schedule_requests = requests.where(is_kind(*SCHEDULE_KINDS))
    stored_enrolments, stored_shifts, (key_change_ids, unstable_ids) = (
        call_concurrently(
            db.spark,
            lambda: materialize_if_large(
                db.flag_stored(
                    stored_enrolments.drop("campaign_id"),
                    KEY,
                    source=db.participates_in,
                )
            ),
            lambda: db.flag_stored(db.scheduled_for, KEY),
            lambda: _find_changing_ids(db, requests),
        )
    )
    unconstrained_holds, constrained_holds = _split_holds_by_capacity(
        holds, stored_enrolments, stored_shifts, schedule_requests
    )
    stored_enrolments, stored_shifts, flagged = call_concurrently(
        db.spark,
        lambda: _filter_relevant_links(
            stored_enrolments,
            requests.where(is_kind(*ENROLL_KINDS)),
            key_change_ids,
            constrained_holds,
            "campaign",
        ),
        lambda: _filter_relevant_links(
            stored_shifts,
            schedule_requests,
            key_change_ids,
            constrained_holds,
            "event_id",
        ),
        lambda: _flag_interdependent_requests(
            requests, unstable_ids, unconstrained_holds, constrained_holds
        ),
    )

    def validate(
        requests: DataFrame, provisional: DataFrame, timeline: Timeline
    ) -> DataFrame:
        resolved = materialize(requests).withColumn("since", F.col("request_id"))
        requested_enrolments = resolved.where(is_kind(*ENROLL_KINDS))
        requested_shifts = resolved.where(is_kind(*SCHEDULE_KINDS))
        accepted_shifts = (
            accepted(provisional)
            .where(is_kind(*SCHEDULE_KINDS))
            .withColumn("since", F.col("request_id"))
        )
        enrolments, shifts = call_concurrently(
            db.spark,
            lambda: _links(
                timeline,
                stored_enrolments,
                requested_enrolments.dropna(subset="campaign"),
                "campaign",
            ),
            lambda: _links(timeline, stored_shifts, accepted_shifts, "event_id"),
        )
        return union_by_name(
            [
                _validate_edits(
                    resolved.where(is_kind(*REGISTER_KINDS, *EDIT_KINDS)),
                    union_by_name([enrolments, shifts]),
                ),
                _validate_enrolments(requested_enrolments, enrolments),
                _validate_shifts(
                    requested_shifts,
                    shifts,
                    _compute_availability_intervals(
                        constrained_holds, enrolments, shifts
                    ),
                ),
            ]
        )

    return validate_until_converged(db, flagged, KEY, validate)


def _find_changing_ids(
    db: Database, requests: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the ids in renumber or delete requests, and their union with the ids that the log may insert."""
    referenced_ids = requests.select(
        "kind", F.explode(F.array(KEY, "new_volunteer_id")).alias(KEY)
    ).dropna()
    key_change_ids = materialize(
        referenced_ids.where(is_kind(*KEY_CHANGE_KINDS)).select(KEY).distinct()
    )
    new_ids = (
        referenced_ids.where(is_kind(*REGISTER_KINDS, "save_volunteer"))
        .select(KEY)
        .distinct()
        .join(db.ids(KEY), KEY, "left_anti")
    )
    return key_change_ids, materialize(
        union_by_name([key_change_ids, new_ids]).distinct()
    )


def _split_holds_by_capacity(
    holds: DataFrame,
    stored_enrolments: DataFrame,
    stored_shifts: DataFrame,
    schedule_requests: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Split the ``holds`` links of events with schedule requests into unconstrained and constrained links.

    A link is unconstrained if the campaign starts with more volunteers than the event has stored and requested
    shifts, which guarantees that a volunteer is always available.
    """
    initial_enrolments = stored_enrolments.where(
        F.col(f"{KEY}_stored") & (F.col("since") == BEFORE_LOG)
    )
    supply = initial_enrolments.groupBy("campaign").agg(F.count("*").alias("supply"))
    shifts_by_event = union_by_name([stored_shifts, schedule_requests]).groupBy(
        "event_id"
    )
    demand = shifts_by_event.agg(
        F.count("*").alias("demand"), F.count("request_id").alias("asked")
    ).where(F.col("asked") > 0)
    with_counts = lookup_join(
        lookup_join(holds, demand, "event_id"), supply, "campaign", "left", holds
    )
    flagged = with_counts.select(
        *holds.columns, is_true(F.col("supply") > F.col("demand")).alias("ample")
    )
    partitions = materialize_partitions(flagged, "ample", ["true", "false"])
    return partitions["true"], partitions["false"]


def _flag_interdependent_requests(
    requests: DataFrame,
    unstable_ids: DataFrame,
    unconstrained_holds: DataFrame,
    constrained_holds: DataFrame,
) -> DataFrame:
    """Flag interdependent requests as ``entangled``, and shifts with an active unconstrained link as ``covered``.

    A request is independent if its volunteer id never changes owner, it references neither an event that may run
    out of volunteers nor such an event's campaign, and no other request is for the same shift.
    """
    schedule_requests = requests.where(is_kind(*SCHEDULE_KINDS))
    shift_keys = [KEY, "event_id"]
    duplicate_shifts = materialize_if_large(
        schedule_requests.groupBy(*shift_keys).count().where(F.col("count") > 1)
    )
    shifts = flag_matches(
        flag_within_intervals(
            schedule_requests, unconstrained_holds, "event_id", "covered"
        ),
        duplicate_shifts,
        shift_keys,
        "repeated",
        schedule_requests,
    )
    shifts = flag_matches(
        shifts,
        constrained_holds.select("event_id").distinct(),
        "event_id",
        "tight",
        schedule_requests,
    )
    enrolments = flag_matches(
        requests.where(is_kind(*ENROLL_KINDS)),
        constrained_holds.select("campaign").distinct(),
        "campaign",
        "tight",
    )
    flagged = union_by_name(
        [shifts, enrolments, requests.where(is_kind(*REGISTER_KINDS, *EDIT_KINDS))]
    )
    flagged = flag_matches(flagged, unstable_ids, KEY, "restless", requests)
    is_interdependent = is_true(
        is_kind(*REGISTER_KINDS, *KEY_CHANGE_KINDS)
        | F.col("restless")
        | F.col("tight")
        | F.col("repeated")
    )
    return materialize(
        flagged.select(
            *requests.columns, "covered", is_interdependent.alias("entangled")
        )
    )


def _filter_relevant_links(
    stored_links: DataFrame,
    requests: DataFrame,
    key_change_ids: DataFrame,
    constrained_holds: DataFrame,
    other_key: str,
) -> DataFrame:
    """Keep only stored links that can affect a request, so each pass scales with the log rather than the tables.

    A link is relevant if a request duplicates it, its volunteer id appears in a renumber or delete request,
    or its campaign or event may run out of volunteers.
    """
    flagged = flag_matches(stored_links, key_change_ids, KEY, "moved")
    flagged = flag_matches(
        flagged,
        constrained_holds.select(other_key).distinct(),
        other_key,
        "tight",
        stored_links,
    )
    flagged = flag_matches(
        flagged,
        requests.select(KEY, other_key).distinct(),
        [KEY, other_key],
        "asked",
        stored_links,
    )
    return materialize(
        flagged.where(F.col("moved") | F.col("tight") | F.col("asked")).select(
            stored_links.columns
        )
    )


def _links(
    timeline: Timeline, stored_links: DataFrame, new_links: DataFrame, other_key: str
) -> DataFrame:
    """Return one row per volunteer record and ``other_key``, with ``since`` set to when the link first exists."""
    is_stored = F.col(f"{KEY}_stored")
    resolved_links = timeline.with_adopter(
        stored_links.withColumnRenamed("since", "not_before")
    ).withColumns(
        {
            "record": F.when(is_stored, make_record_id(KEY)).otherwise(F.col("record")),
            "since": F.when(is_stored, BEFORE_LOG).otherwise(F.col("since")),
        }
    )
    links = union_by_name(
        [resolved_links, new_links.withColumn("not_before", F.col("since"))]
    ).dropna(subset="record")
    return materialize(
        links.groupBy("record", other_key).agg(
            F.min(F.greatest("since", "not_before")).alias("since"),
            F.coalesce(F.max("until"), F.lit(AFTER_LOG)).alias("until"),
        )
    )


def _compute_availability_intervals(
    holds: DataFrame, enrolments: DataFrame, shifts: DataFrame
) -> DataFrame:
    """Return the intervals, ``since`` to ``until``, during which each event has an available volunteer.

    A volunteer is available from enrolment up to and including the request that schedules them. For an event with
    N shifts, only the campaign's first N + 1 volunteers are needed, since at least one of them remains available.
    """
    enrolments = materialize_if_large(apply_key_filter(enrolments, "campaign", holds))
    enrolment_counts = enrolments.groupBy("campaign").agg(F.count("*").alias("roster"))
    shift_counts = shifts.groupBy("event_id").agg(F.count("*").alias("staff"))
    with_counts = lookup_join(
        lookup_join(holds, enrolment_counts, "campaign"),
        shift_counts,
        "event_id",
        "left",
        holds,
    ).fillna(0, "staff")
    slots = repeat_rows(
        with_counts.withColumn("needed", F.least("roster", F.col("staff") + 1)),
        "needed",
        "line",
    )

    ranked_enrolments = with_group_position(
        enrolments, ["campaign"], ["since", "record"], "line", enrolments
    )
    candidates = lookup_join(
        slots,
        ranked_enrolments.drop("until").withColumnRenamed("since", "enrolled"),
        ["campaign", "line"],
    )
    return _with_first_link(candidates, shifts, "event_id").select(
        "event_id",
        F.greatest("since", "enrolled").alias("since"),
        F.least("until", F.col("linked") + 1).alias("until"),
    )


def _validate_edits(requests: DataFrame, references: DataFrame) -> DataFrame:
    is_register = is_kind(*REGISTER_KINDS)
    is_upsert = is_kind("save_volunteer")
    is_delete = is_kind("delete_volunteer")
    is_renumber = is_kind("renumber_volunteer")
    record_missing = F.col("record").isNull()
    new_id_taken = F.col("occupant").isNotNull()
    validated = assign_status(
        union_by_name(
            [
                flag_within_intervals(
                    requests.where(is_delete), references, "record", "in_use"
                ),
                requests.where(~is_delete),
            ]
        ),
        bad_value=F.col("bad_value"),
        no_parent=F.col("no_parent"),
        id_taken=is_register & new_id_taken,
        missing_id=is_upsert & F.col(KEY).isNull(),
        inserted=is_upsert & record_missing,
        updated=is_upsert,
        not_found=~is_register & record_missing,
        bad_new_id=is_renumber & (F.col("new_volunteer_id").isNull() | new_id_taken),
        referenced=F.col("in_use"),
        deleted=is_delete,
    )
    new_id = F.when(is_upsert & record_missing, F.col(KEY)).otherwise(
        F.col("new_volunteer_id")
    )
    is_id_change = is_renumber & (F.col(KEY) != F.col("new_volunteer_id"))
    with_id_changes = validated.withColumns(
        {
            "old_id": F.when(~is_upsert, F.col(KEY)),
            "new_id": new_id,
            "emptied_id": F.when(
                (is_id_change & ~new_id_taken) | (is_delete & is_successful()),
                F.col(KEY),
            ),
            "filled_id": F.when(is_upsert & is_successful(), F.col(KEY)).when(
                (is_id_change & ~record_missing) | is_successful(), new_id
            ),
        }
    )
    return with_id_changes.withColumn(
        "record", F.coalesce("record", make_record_id("new_id", "request_id"))
    )


def _validate_enrolments(requests: DataFrame, enrolments: DataFrame) -> DataFrame:
    return assign_status(
        _with_first_link(requests, enrolments, "campaign"),
        no_parent=F.col("no_parent"),
        unknown_volunteer=F.col("record").isNull(),
        unknown_campaign=F.col("campaign").isNull(),
        duplicate=F.col("linked") < F.col("request_id"),
    )


def _validate_shifts(
    requests: DataFrame, shifts: DataFrame, availability_intervals: DataFrame
) -> DataFrame:
    return assign_status(
        flag_within_intervals(
            _with_first_link(requests, shifts, "event_id"),
            availability_intervals,
            "event_id",
            "staffable",
        ),
        no_parent=F.col("no_parent"),
        unknown_event=F.col("no_event"),
        nobody_available=~F.col("covered") & ~F.col("staffable"),
        unknown_volunteer=F.col("record").isNull(),
        duplicate=F.col("linked") < F.col("request_id"),
    )


def _with_first_link(
    requests: DataFrame, links: DataFrame, other_key: str
) -> DataFrame:
    return lookup_join(
        requests,
        links.select("record", other_key, F.col("since").alias("linked")),
        ["record", other_key],
        "left",
    )
