"""Propose volunteer assignments for all upcoming events in one batch.

Enumerating every eligible pair would cross join a large campaign's events with its volunteers. Instead,
open seats are pooled by campaign and date, and each pool samples a few candidates per seat from the
campaign's roster. Pools with unfilled seats retry with a larger sample until they are full or nobody
on the whole roster is available. The result is a maximal matching: no further assignment can be added.
"""

from datetime import datetime
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.database import Database
from almoner.functions.times import DEFAULT_AS_OF, day_of, timestamp_literal
from almoner.operators.frames import repeat_rows, union_by_name
from almoner.operators.ordering import with_group_position
from almoner.operators.skew import lookup_join
from almoner.sources.scratch import materialize
from almoner.sources.warehouse import open_database

POOL_KEY = ["campaign_id", "event_date"]
SEAT_KEY = ["event_id", "seat"]
WORKDAY_KEY = ["volunteer_id", "event_date"]

# Candidates sampled per open seat on the first attempt, and the growth factor for each retry.
CANDIDATES_PER_SEAT = 8


def staff_upcoming_events(
    db: Database, as_of: datetime, crew_size: int = 5
) -> DataFrame:
    """Propose volunteers to staff each event at or after ``as_of`` up to ``crew_size``, subject to availability.

    A volunteer must be enrolled in one of the event's campaigns and have no other event on that day.
    """
    events = db.org_events.select(
        "event_id", "event_time", day_of("event_time").alias("event_date")
    )
    shifts = db.pairs("scheduled_for", "volunteer_id")
    events_from_today = events.where(
        F.col("event_time") >= timestamp_literal(as_of.date())
    )
    booked = materialize(
        lookup_join(shifts, events_from_today, "event_id").select(
            "event_id", *WORKDAY_KEY
        )
    )

    seats = _find_open_seats(
        db,
        events.where(F.col("event_time") >= timestamp_literal(as_of)),
        booked,
        crew_size,
    )
    rosters = materialize(_build_rosters(db, seats))
    roster_sizes = rosters.groupBy("campaign_id").agg(F.count("*").alias("roster_size"))
    seats = materialize(lookup_join(seats, roster_sizes, "campaign_id"))

    proposals = [booked.limit(0)]
    for attempt in count(1):
        if seats.isEmpty():
            return union_by_name(proposals)
        pools = seats.groupBy(*POOL_KEY, "roster_size").agg(
            F.least("roster_size", F.count("*") * float(CANDIDATES_PER_SEAT**attempt))
            .cast("long")
            .alias("stretch")
        )
        available = materialize(
            _find_free_volunteers(pools, rosters, union_by_name([booked, *proposals]))
        )
        assigned = materialize(_assign_seats(available, seats, attempt))
        proposals.append(assigned.select(booked.columns))

        unassigned = lookup_join(
            available, assigned.select(WORKDAY_KEY), WORKDAY_KEY, "left_anti"
        )
        retry_pools = (
            union_by_name(
                [unassigned, pools.where(F.col("stretch") < F.col("roster_size"))]
            )
            .select(POOL_KEY)
            .distinct()
        )
        unfilled = lookup_join(seats, assigned.select(SEAT_KEY), SEAT_KEY, "left_anti")
        seats = materialize(lookup_join(unfilled, retry_pools, POOL_KEY, "left_semi"))


def _find_open_seats(
    db: Database, events: DataFrame, booked: DataFrame, crew_size: int
) -> DataFrame:
    """Return one row per unfilled event seat for each campaign that holds the event."""
    staff_counts = events.join(
        booked.groupBy("event_id").count(), "event_id", "left"
    ).fillna(0, "count")
    understaffed = db.pairs_with(
        "holds", staff_counts.where(F.col("count") < crew_size), "event_id"
    )
    return understaffed.select(
        *POOL_KEY,
        "event_id",
        F.explode(F.sequence("count", F.lit(crew_size - 1))).alias("seat")
    )


def _build_rosters(db: Database, seats: DataFrame) -> DataFrame:
    """Return the volunteers of campaigns with open seats, with their roster position in ``line``."""
    campaign_ids = seats.select("campaign_id").distinct()
    enrolled = db.only_stored(
        db.pairs_with("participates_in", campaign_ids, "campaign_id"), "volunteer_id"
    )
    return with_group_position(enrolled, ["campaign_id"], ["volunteer_id"], "line")


def _find_free_volunteers(
    pools: DataFrame, rosters: DataFrame, booked: DataFrame
) -> DataFrame:
    """Return each pool's sampled volunteers who are available that day. Offsets vary by date to balance workload."""
    offset = F.pmod(F.xxhash64(*POOL_KEY), "roster_size")
    position = F.pmod(offset + F.col("step"), "roster_size").alias("line")
    sampled_positions = repeat_rows(pools, "stretch", "step").select(
        *POOL_KEY, position
    )
    candidates = lookup_join(sampled_positions, rosters, ["campaign_id", "line"]).drop(
        "line"
    )
    return lookup_join(
        candidates, booked.select(WORKDAY_KEY).distinct(), WORKDAY_KEY, "left_anti"
    )


def _assign_seats(available: DataFrame, seats: DataFrame, attempt: int) -> DataFrame:
    """Match volunteers to seats by rank, in one pool per day. Seats matched by several pools keep the lowest id."""
    preference = F.struct(
        F.xxhash64(*POOL_KEY, "volunteer_id", F.lit(attempt)), "campaign_id"
    )
    pool_choices = available.groupBy(*WORKDAY_KEY).agg(
        F.min_by("campaign_id", preference).alias("campaign_id")
    )
    ranked_volunteers = with_group_position(
        pool_choices, POOL_KEY, ["volunteer_id"], "turn"
    )
    # Fill low seat numbers first to prioritize the events with the fewest volunteers.
    ranked_seats = with_group_position(
        seats,
        POOL_KEY,
        ["seat", F.xxhash64("campaign_id", "event_id"), "event_id"],
        "turn",
    )
    matches = ranked_volunteers.join(ranked_seats, [*POOL_KEY, "turn"])
    return matches.groupBy(*SEAT_KEY, "event_date").agg(
        F.min("volunteer_id").alias("volunteer_id")
    )


def run_staff_upcoming_events(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    crew_size: int = 5,
) -> DataFrame:
    """Propose volunteers for all future events without booking anyone twice in a day."""
    return staff_upcoming_events(open_database(spark, data_dir), as_of, crew_size)
