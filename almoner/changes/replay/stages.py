"""Replay one batch of the request log in stages. Each stage uses the results of the previous ones."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.changes.change import Change, is_successful
from almoner.changes.deletions import validate_deletions
from almoner.changes.judging import (
    accepted,
    assign_status,
    flag_duplicates,
    is_kind,
    missing,
    parse_requests,
)
from almoner.changes.replay import campaigns, volunteers
from almoner.changes.replay.outcome import build_table_updates
from almoner.changes.replay.timeline import (
    AFTER_LOG,
    BEFORE_LOG,
    Timeline,
    flag_within_intervals,
)
from almoner.database import Database
from almoner.functions.logic import is_true
from almoner.model.requests import FIELDS_BY_KIND, READ_KINDS
from almoner.model.tables import ENTITY_BY_KEY
from almoner.operators.frames import union_by_name
from almoner.operators.ordering import with_global_row_number
from almoner.operators.skew import lookup_join
from almoner.plans.facts import apply_key_filter
from almoner.session import call_concurrently
from almoner.sources.scratch import materialize, materialize_if_large

WRITE_KINDS = tuple(kind for kind in FIELDS_BY_KIND if kind not in READ_KINDS)
EVENT_KINDS = ("add_event", "setup_event")

# Auto-generated id columns, mapped to the request kinds that generate them.
GENERATED_ID_KINDS = {
    "campaign_id": ("create_campaign",),
    "event_id": EVENT_KINDS,
    "volunteer_id": volunteers.REGISTER_KINDS,
    "deposit_id": ("add_donation",),
    "expense_id": ("add_expense", "create_campaign"),
}

# Id columns that staff can also set explicitly, mapped to the request kinds that set them.
EXPLICIT_ID_KINDS = {
    "campaign_id": ("renumber_campaign",),
    "volunteer_id": ("renumber_volunteer", "save_volunteer"),
}


def replay_requests(
    db: Database,
    requests: DataFrame,
    earlier: DataFrame | None = None,
    last_issued: Mapping[str, int] | None = None,
) -> Change:
    """Apply requests of all kinds in order. Each outcome includes the ``issued_id`` of any record it created.

    To resume from a previous batch, pass its ``progress`` as ``last_issued`` and the previous outcomes as
    ``earlier``. Those outcomes are used to look up the parents of setup requests.
    """
    batch = _ReplayBatch(db, requests, earlier, last_issued)
    campaign_verdicts = batch.settle_campaigns()
    campaign_timeline = Timeline(campaigns.KEY, campaign_verdicts)
    (
        financial_verdicts,
        member_deletions,
        (new_events, volunteer_verdicts, event_deletions),
    ) = call_concurrently(
        db.spark,
        lambda: batch.number_money(campaign_verdicts),
        lambda: materialize(
            validate_deletions(db, batch.of_kind("delete_member"), "member_id")
        ),
        lambda: batch.settle_events_and_volunteers(
            campaign_verdicts, campaign_timeline
        ),
    )

    verdicts = union_by_name(
        [
            financial_verdicts.withColumnRenamed("record", "campaign"),
            _apply_event_deletions(
                volunteer_verdicts, event_deletions
            ).withColumnRenamed("record", "volunteer"),
            new_events,
            event_deletions,
            member_deletions,
        ]
    ).select(
        "request_id", "status", "campaign", "volunteer", "new_id", *GENERATED_ID_KINDS
    )
    validated = materialize(
        batch.log.drop(*GENERATED_ID_KINDS).join(verdicts, "request_id")
    )

    issued_id = F.coalesce(
        *(
            F.when(is_kind(*kinds) & is_successful(), F.col(key))
            for key, kinds in GENERATED_ID_KINDS.items()
        )
    )
    outcomes = validated.select(
        "request_id", "kind", "status", issued_id.alias("issued_id")
    )
    update = build_table_updates(
        db,
        validated.where(is_successful()),
        campaign_timeline,
        Timeline(volunteers.KEY, volunteer_verdicts),
    )
    id_counters, max_ids = batch.last_ids(validated)
    return Change(
        union_by_name([outcomes, _classify_non_write_requests(requests)]),
        replace(update, issued_ids=max_ids, progress=id_counters),
    )


class _ReplayBatch:
    def __init__(
        self,
        db: Database,
        requests: DataFrame,
        earlier: DataFrame | None,
        last_issued: Mapping[str, int] | None,
    ):
        self.db, self.earlier = db, earlier
        self.log, last_id_by_table = call_concurrently(
            db.spark,
            lambda: materialize(parse_requests(requests, *WRITE_KINDS)),
            lambda: db.last_ids(*GENERATED_ID_KINDS),
        )
        self.last_stored = {
            key: last_id_by_table[ENTITY_BY_KEY[key].name] for key in GENERATED_ID_KINDS
        }
        self.last_issued = last_issued or self.last_stored

    def of_kind(self, *kinds: str) -> DataFrame:
        """Select requests of the given kinds with only the columns needed for validation (no text, amounts or dates)."""
        id_columns = [name for name in self.log.columns if name.endswith("_id")]
        return self.log.where(is_kind(*kinds)).select("kind", "bad_value", *id_columns)

    def settle_campaigns(self) -> DataFrame:
        is_valid = ~F.col("bad_value")
        create_requests = self._with_ids(
            self.of_kind("create_campaign"), "campaign_id", is_valid, "new_campaign_id"
        )
        other_requests = self.of_kind(*campaigns.KINDS).where(
            ~is_kind("create_campaign")
        )
        verdicts = campaigns.settle_campaigns(
            self.db, union_by_name([create_requests, other_requests])
        )
        return verdicts.withColumn(
            "campaign_id", F.coalesce("campaign_id", "new_campaign_id")
        )

    def number_money(self, campaign_verdicts: DataFrame) -> DataFrame:
        is_deposit = is_kind(*GENERATED_ID_KINDS["deposit_id"])
        is_expense = is_kind(*GENERATED_ID_KINDS["expense_id"])
        verdicts = campaign_verdicts.select(
            "request_id", "kind", "status", "record", "new_id", "campaign_id"
        )
        deposits = self._with_ids(
            verdicts.where(is_deposit), "deposit_id", is_successful()
        )
        return union_by_name(
            [
                deposits,
                self._with_ids(
                    verdicts.where(~is_deposit),
                    "expense_id",
                    is_successful() & is_expense,
                ),
            ]
        )

    def settle_events_and_volunteers(
        self, campaign_verdicts: DataFrame, timeline: Timeline
    ) -> tuple[DataFrame, ...]:
        """Return the verdicts for event creations, volunteer requests and event deletions."""

        def get_stored_links(relationship: str) -> DataFrame:
            return timeline.spans(self.db[relationship].distinct()).withColumnRenamed(
                "record", "campaign"
            )

        dependent_requests = self._with_campaign(campaign_verdicts, timeline)
        new_events = self._judge_new_events(
            dependent_requests.where(is_kind(*EVENT_KINDS))
        )
        all_holds = union_by_name([get_stored_links("holds"), accepted(new_events)])
        holds = materialize(all_holds.select("event_id", "campaign", "since", "until"))
        requests = self._volunteer_requests(dependent_requests, new_events)
        volunteer_verdicts = volunteers.resolve_volunteer_requests(
            self.db, requests, get_stored_links("participates_in"), holds
        )
        volunteer_verdicts = volunteer_verdicts.withColumn(
            "volunteer_id", F.coalesce("volunteer_id", "new_volunteer_id")
        )
        return (
            new_events,
            volunteer_verdicts,
            materialize(
                self._judge_event_deletions(new_events, holds, volunteer_verdicts)
            ),
        )

    def last_ids(self, validated: DataFrame) -> tuple[dict[str, int], dict[str, int]]:
        """Return the current id counter for each key and the id high-water mark for each table."""
        generated_id_aggs = [
            F.max(F.when(is_kind(*kinds), F.col(key))).alias(key)
            for key, kinds in GENERATED_ID_KINDS.items()
        ]
        applied_new_id = F.when(is_successful(), F.col("new_id"))
        explicit_id_aggs = [
            F.max(F.when(is_kind(*kinds), applied_new_id)).alias(f"new_{key}")
            for key, kinds in EXPLICIT_ID_KINDS.items()
        ]
        aggregates = (
            validated.agg(*generated_id_aggs, *explicit_id_aggs).first().asDict()
        )
        batch_max_ids = {
            name: value for name, value in aggregates.items() if value is not None
        }
        id_counters = {
            key: batch_max_ids.get(key, self.last_issued[key])
            for key in GENERATED_ID_KINDS
        }
        max_ids = {
            key: max(
                last_id, self.last_stored[key], batch_max_ids.get(f"new_{key}", last_id)
            )
            for key, last_id in id_counters.items()
        }
        return id_counters, {
            ENTITY_BY_KEY[key].name: value for key, value in max_ids.items()
        }

    def _with_campaign(
        self, campaign_verdicts: DataFrame, timeline: Timeline
    ) -> DataFrame:
        """Return campaign-dependent requests with the campaign record as of each request and its end, ``until``."""
        requests = self.of_kind(
            *EVENT_KINDS, *volunteers.ENROLL_KINDS, *volunteers.REGISTER_KINDS
        )
        requests = materialize_if_large(
            self._inheriting(
                requests, campaign_verdicts, "create_campaign", "campaign_id"
            )
        )
        with_intervals = timeline.with_end(
            timeline.with_record(self.db, requests).withColumn(
                "since", F.col("request_id")
            )
        )
        return materialize(with_intervals.withColumnRenamed("record", "campaign"))

    def _judge_new_events(self, requests: DataFrame) -> DataFrame:
        validated = assign_status(
            requests,
            bad_value=F.col("bad_value"),
            no_parent=F.col("no_parent"),
            unknown_campaign=F.col("campaign").isNull(),
        )
        return self._with_ids(validated, "event_id", is_successful())

    def _volunteer_requests(
        self, dependent_requests: DataFrame, new_events: DataFrame
    ) -> DataFrame:
        is_valid = ~F.col("bad_value") & ~F.col("no_parent")
        register_requests = dependent_requests.where(
            is_kind(*volunteers.REGISTER_KINDS)
        )
        schedule_requests = self._inheriting(
            self.of_kind(*volunteers.SCHEDULE_KINDS),
            new_events,
            "setup_event",
            "event_id",
        )
        return union_by_name(
            [
                self._with_ids(
                    register_requests, "volunteer_id", is_valid, "new_volunteer_id"
                ),
                dependent_requests.where(is_kind(*volunteers.ENROLL_KINDS)),
                self._flag_no_event(schedule_requests, new_events),
                self.of_kind(*volunteers.EDIT_KINDS),
            ]
        )

    def _judge_event_deletions(
        self, new_events: DataFrame, holds: DataFrame, volunteer_verdicts: DataFrame
    ) -> DataFrame:
        """Accept the first delete request made while an event is unreferenced.

        This is safe because an event without a campaign cannot gain new references.
        """
        stored_links = union_by_name([self.db.scheduled_for, self.db.supports]).select(
            "event_id", F.lit(BEFORE_LOG).alias("since")
        )
        new_shifts = (
            accepted(volunteer_verdicts)
            .where(is_kind(*volunteers.SCHEDULE_KINDS))
            .select("event_id", "since")
        )
        references = union_by_name(
            [
                holds,
                union_by_name([stored_links, new_shifts]).withColumn(
                    "until", F.lit(AFTER_LOG)
                ),
            ]
        )
        deletions = materialize(
            self._flag_no_event(self.of_kind("delete_event"), new_events)
        )
        flagged = flag_within_intervals(
            deletions,
            apply_key_filter(references, "event_id", deletions),
            "event_id",
            "in_use",
        )
        return assign_status(
            flag_duplicates(flagged, ["event_id", "no_event", "in_use"]),
            not_found=F.col("no_event") | (~F.col("in_use") & F.col("repeated")),
            referenced=F.col("in_use"),
            otherwise="deleted",
        )

    def _with_ids(
        self,
        requests: DataFrame,
        key: str,
        condition: Column,
        output_col: str | None = None,
    ) -> DataFrame:
        numbered = with_global_row_number(
            requests, ["request_id"], "_serial", condition
        )
        return numbered.withColumn(
            output_col or key, F.col("_serial") + self.last_issued[key]
        ).drop("_serial")

    def _flag_no_event(self, requests: DataFrame, new_events: DataFrame) -> DataFrame:
        """Add ``no_event``, true if the event is neither stored nor created by an earlier request."""
        created_events = accepted(new_events).select(
            "event_id", F.col("request_id").alias("added")
        )
        flagged = self.db.flag_stored(
            lookup_join(requests, created_events, "event_id", "left"), "event_id"
        )
        return flagged.withColumn(
            "no_event",
            missing("event_id") & ~is_true(F.col("added") < F.col("request_id")),
        )

    def _inheriting(
        self, requests: DataFrame, verdicts: DataFrame, parent_kind: str, key: str
    ) -> DataFrame:
        """Fill each setup request's ``key`` from its earlier, accepted parent. Flag ``no_parent`` if there is none."""
        parents = verdicts.withColumnRenamed(key, "issued_id")
        if self.earlier is not None:
            parents = union_by_name([parents, self.earlier])
        parents = accepted(parents).where(is_kind(parent_kind))
        parent_ids = parents.select(
            F.col("request_id").alias("parent_request_id"), "issued_id"
        )
        inherited_id = F.when(
            F.col("parent_request_id") < F.col("request_id"), F.col("issued_id")
        )
        no_parent = F.col("kind").startswith("setup_") & inherited_id.isNull()
        joined = lookup_join(
            requests, materialize_if_large(parent_ids), "parent_request_id", "left"
        )
        return joined.withColumns(
            {key: F.coalesce(key, inherited_id), "no_parent": no_parent}
        ).drop("issued_id")


def _apply_event_deletions(
    volunteer_verdicts: DataFrame, event_deletions: DataFrame
) -> DataFrame:
    """Correct the status of requests for already deleted events from ``nobody_available`` to ``unknown_event``."""
    deleted_events = event_deletions.where(is_successful()).select(
        "event_id", F.col("request_id").alias("event_deleted")
    )
    status = F.when(
        F.col("event_deleted") < F.col("request_id"), "unknown_event"
    ).otherwise(F.col("status"))
    return lookup_join(
        volunteer_verdicts, deleted_events, "event_id", "left"
    ).withColumn("status", status)


def _classify_non_write_requests(requests: DataFrame) -> DataFrame:
    non_write_requests = (
        requests.where(~is_true(is_kind(*WRITE_KINDS)))
        .select("request_id", "kind")
        .distinct()
    )
    return assign_status(
        non_write_requests, read_only=is_kind(*READ_KINDS), otherwise="invalid_choice"
    )
