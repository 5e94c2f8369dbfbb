"""End-to-end campaign setup.

Setup steps are submitted before the campaign has an id, so each references its parent request: a
``create_campaign``, or a ``setup_event`` for scheduling steps. A step is rejected if its parent is rejected.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.changes.change import Change, apply_requests, read_previous_outcomes
from almoner.changes.counters import as_newcomers, enrolled_volunteers, storing
from almoner.changes.entries import validate_campaigns, with_zero_fundraised_amount
from almoner.changes.judging import (
    accepted,
    assign_status,
    flag_duplicates,
    null_unless_accepted,
    assign_ids,
    missing,
    get_typed_requests,
)
from almoner.database import Database
from almoner.operators.frames import union_by_name
from almoner.operators.skew import flag_matches, lookup_join
from almoner.session import call_concurrently
from almoner.sources.scratch import materialize
from almoner.sources.warehouse import Update, open_output, read_requests


def setup_campaigns(
    db: Database, requests: DataFrame, earlier: DataFrame | None = None
) -> Change:
    """Create campaigns and record their costs, register and enrol volunteers, and add events and shifts.

    Pass this operation's previous outcomes as ``earlier`` to let steps continue a setup from a previous batch.
    """
    campaigns = assign_ids(db, validate_campaigns(requests), "campaigns", "expenses")
    validator = _SetupValidator(db, requests, campaigns, earlier)
    registrations, enrolments, events = call_concurrently(
        db.spark, validator.registrations, validator.enrolments, validator.events
    )
    shifts = validator.shifts(events, enrolments)

    outcomes = union_by_name([campaigns, registrations, enrolments, events, shifts])
    updated_volunteers = enrolled_volunteers(db.volunteers, accepted(enrolments))
    update = storing(
        union_by_name([updated_volunteers, as_newcomers(accepted(registrations))])
    ) | Update(
        append={
            **dict.fromkeys(["campaigns", "expenses", "incurs"], accepted(campaigns)),
            **dict.fromkeys(
                ["org_events", "holds"], with_zero_fundraised_amount(accepted(events))
            ),
            "participates_in": accepted(enrolments),
            "scheduled_for": accepted(shifts),
        },
    )
    return Change(
        outcomes.select(
            "request_id",
            "kind",
            "status",
            *null_unless_accepted("campaign_id", "event_id")
        ),
        update,
    )


class _SetupValidator:
    """Validates the setup steps that depend on a batch's ``create_campaign`` requests."""

    def __init__(
        self,
        db: Database,
        requests: DataFrame,
        campaigns: DataFrame,
        earlier: DataFrame | None,
    ):
        self.db, self.requests = db, requests
        self.earlier = (
            None
            if earlier is None
            else db.only_stored(accepted(earlier), "campaign_id")
        )
        self.campaigns = self._parents(campaigns, "create_campaign", "campaign_id")

    def registrations(self) -> DataFrame:
        return self._new_records("setup_register", "volunteers")

    def events(self) -> DataFrame:
        return self._new_records("setup_event", "org_events")

    def enrolments(self) -> DataFrame:
        validated = assign_status(
            self._assignments(
                "setup_enroll", self.campaigns, "participates_in", "campaign_id"
            ),
            no_parent=F.col("campaign_id").isNull(),
            unknown_volunteer=missing("volunteer_id"),
            duplicate=F.col("repeated") | F.col("linked"),
        )
        return materialize(validated)

    def shifts(self, events: DataFrame, enrolments: DataFrame) -> DataFrame:
        parents = self._parents(events, "setup_event", "campaign_id", "event_id")
        steps = self._assignments(
            "setup_schedule", parents, "scheduled_for", "event_id"
        )
        all_enrolments = union_by_name(
            [
                accepted(enrolments),
                self._earlier_links("participates_in", "campaign_id"),
            ]
        )
        validated = assign_status(
            flag_matches(
                steps,
                all_enrolments.select("campaign_id").distinct(),
                "campaign_id",
                "staffable",
            ),
            no_parent=F.col("event_id").isNull(),
            unknown_volunteer=missing("volunteer_id"),
            nobody_available=~F.col("staffable"),
            duplicate=F.col("repeated") | F.col("linked"),
        )
        return materialize(validated)

    def _parents(self, validated: DataFrame, kind: str, *id_columns: str) -> DataFrame:
        """Return the accepted parent requests of the given kind, with the ids their child steps inherit."""
        parents = accepted(validated)
        if self.earlier is not None:
            parents = union_by_name(
                [parents, self.earlier.where(F.col("kind") == kind)]
            )
        return parents.select(
            F.col("request_id").alias("parent_request_id"), *id_columns
        )

    def _earlier_links(self, link_table: str, key: str) -> DataFrame:
        """Return the existing link table rows for campaigns or events set up in previous batches."""
        if self.earlier is None:
            return self.db[link_table].limit(0)
        return lookup_join(
            self.db.pairs(link_table),
            self.earlier.select(key).distinct(),
            key,
            "left_semi",
        )

    def _new_records(self, kind: str, table: str) -> DataFrame:
        steps = lookup_join(
            get_typed_requests(self.requests, kind),
            self.campaigns,
            "parent_request_id",
            "left",
        )
        validated = assign_status(
            steps, bad_value=F.col("bad_value"), no_parent=F.col("campaign_id").isNull()
        )
        return assign_ids(self.db, validated, table)

    def _assignments(
        self, kind: str, parents: DataFrame, link_table: str, key: str
    ) -> DataFrame:
        typed_requests = flag_duplicates(
            get_typed_requests(self.requests, kind),
            ["parent_request_id", "volunteer_id"],
        )
        steps = self.db.flag_stored(
            lookup_join(typed_requests, parents, "parent_request_id", "left"),
            "volunteer_id",
        )
        return flag_matches(
            steps, self._earlier_links(link_table, key), [key, "volunteer_id"], "linked"
        )


def run_setup_campaigns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Set up new campaigns with their costs, volunteers, events and schedules, and publish them atomically."""
    warehouse = open_output(spark, data_dir, output_dir)
    job_name = "setup_campaigns"
    operation = partial(
        setup_campaigns, earlier=read_previous_outcomes(warehouse, job_name)
    )
    return apply_requests(
        warehouse, read_requests(spark, data_dir), job_name, operation, strict
    )
