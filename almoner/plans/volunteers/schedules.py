"""Volunteer availability, schedule conflicts and crews connected by shared events."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.database import Database
from almoner.functions.times import SECONDS_PER_HOUR, elapsed, timestamp_literal
from almoner.operators.frames import union_by_name
from almoner.operators.graph import connected_components
from almoner.operators.skew import many_to_many_join, lookup_join, with_group_aggregates
from almoner.plans.facts import KeyFilter, apply_key_filter
from almoner.sources.scratch import materialize, materialize_if_large
from almoner.sources.warehouse import open_database

# Batch a campaign's events into arrays of about this size, so the roster joins to one row per batch, not per event.
_EVENTS_PER_LIST = 256


def available_volunteers(db: Database, event_ids: KeyFilter = None) -> DataFrame:
    """For each event, return the volunteers enrolled in any of its campaigns who are not yet scheduled for it.

    Event-volunteer pairs are exploded only in the last step, so they are not shuffled. The exception is
    events shared by several campaigns, which need a shuffle to deduplicate their volunteers.
    """
    volunteers = db.volunteers.select(
        "volunteer_id", "name", "tier", "num_participated_in"
    )
    requested_events = apply_key_filter(db.pairs("holds"), "event_id", event_ids)
    events = with_group_aggregates(
        requested_events, "event_id", db.holds, holders=F.count("*")
    )
    events = with_group_aggregates(events, "campaign_id", db.holds, events=F.count("*"))
    batch_id = F.pmod(
        F.xxhash64("event_id"), F.ceil(F.col("events") / _EVENTS_PER_LIST)
    )
    events = materialize_if_large(
        events.withColumns({"part": batch_id, "is_shared": F.col("holders") > 1})
    )

    batch_key = ["campaign_id", "part", "is_shared"]
    batches = events.groupBy(batch_key).agg(F.collect_list("event_id").alias("events"))
    shifts = db.scheduled_for.join(events, "event_id")
    scheduled = shifts.groupBy(*batch_key, "volunteer_id").agg(
        F.collect_set("event_id").alias("worked")
    )
    rosters = many_to_many_join(
        batches,
        db.pairs_with("participates_in", volunteers, "volunteer_id"),
        "campaign_id",
    )
    candidates = rosters.join(scheduled, [*batch_key, "volunteer_id"], "left")
    available_event = F.explode(
        F.array_except("events", F.coalesce("worked", F.array()))
    ).alias("event_id")
    single_campaign, multi_campaign = (
        candidates.where(F.col("is_shared") == flag).select(
            available_event, *volunteers.columns
        )
        for flag in (False, True)
    )
    return single_campaign.unionAll(multi_campaign.distinct())


def events_with_available_volunteers(
    db: Database, event_ids: DataFrame | None = None
) -> DataFrame:
    """Return the ids of events with at least one available volunteer, without enumerating every pair.

    If a campaign has more volunteers than are scheduled for the event, one must be available. Only the
    remaining rosters are anti-joined to the schedule, which avoids row explosion for large campaigns or events.
    """
    events = materialize_if_large(
        apply_key_filter(db.pairs("holds"), "event_id", event_ids)
    )
    enrolled = materialize_if_large(db.pairs("participates_in", "volunteer_id"))
    scheduled = materialize_if_large(db.pairs("scheduled_for"))
    counts = lookup_join(
        events,
        enrolled.groupBy("campaign_id").agg(F.count("*").alias("roster")),
        "campaign_id",
    )
    counts = lookup_join(
        counts,
        scheduled.groupBy("event_id").agg(F.count("*").alias("staff")),
        "event_id",
        "left",
        events,
    )
    flagged = materialize(
        counts.withColumn("has_spare", F.col("roster") > F.coalesce("staff", F.lit(0)))
    )

    candidates = many_to_many_join(
        flagged.where(~F.col("has_spare")), enrolled, "campaign_id"
    )
    available = lookup_join(
        candidates, scheduled, ["event_id", "volunteer_id"], "left_anti"
    )
    return (
        union_by_name([flagged.where("has_spare"), available])
        .select("event_id")
        .distinct()
    )


def volunteer_schedule_clashes(db: Database, event_hours: int = 4) -> DataFrame:
    """Return each pair of a volunteer's events that start less than ``event_hours`` apart, earlier event first.

    Shifts are grouped into time buckets of that length and joined only to the same bucket and the next.
    All shifts within a bucket conflict, so the cost is proportional to the number of conflicts found.
    """
    event_seconds = event_hours * SECONDS_PER_HOUR
    timed_shifts = db.pairs_with(
        "scheduled_for",
        db.org_events.select("event_id", "event_time").dropna(),
        "event_id",
    )
    time_bucket = elapsed(
        timestamp_literal(date.min), F.col("event_time"), event_seconds
    )
    shifts = materialize(
        db.only_stored(timed_shifts, "volunteer_id").select(
            "volunteer_id",
            time_bucket.alias("slot"),
            F.struct("event_time", "event_id").alias("shift"),
        )
    )
    expanded_shifts = shifts.withColumn(
        "slot", F.explode(F.array("slot", F.col("slot") + 1))
    )
    candidate_pairs = many_to_many_join(
        expanded_shifts.withColumnRenamed("shift", "first"),
        shifts.withColumnRenamed("shift", "second"),
        ["volunteer_id", "slot"],
    )
    ordered_pairs = candidate_pairs.where(F.col("first") < F.col("second")).select(
        "volunteer_id",
        F.col("first.event_id").alias("first_event_id"),
        F.col("second.event_id").alias("second_event_id"),
        elapsed(F.col("first.event_time"), F.col("second.event_time"), 60).alias(
            "minutes_apart"
        ),
    )
    return ordered_pairs.where(F.col("minutes_apart") * 60 < event_seconds)


def volunteer_crews(db: Database) -> DataFrame:
    """Return each volunteer's crew: their connected component over shared events, identified by its lowest id.

    Linking each volunteer to the event's lowest volunteer id gives the same components as linking all pairs.
    """
    shifts = materialize(db.pairs("scheduled_for", "volunteer_id", "event_id"))
    representatives = shifts.groupBy("event_id").agg(
        F.min("volunteer_id").alias("target")
    )
    edges = lookup_join(shifts, representatives, "event_id").select(
        F.col("volunteer_id").alias("source"), "target"
    )
    event_counts = representatives.groupBy(F.col("target").alias("volunteer_id")).agg(
        F.count("*").alias("events")
    )
    components = materialize(
        db.ids("volunteer_id")
        .join(
            connected_components(edges).toDF("volunteer_id", "component"),
            "volunteer_id",
            "left",
        )
        .join(event_counts, "volunteer_id", "left")
        .withColumn("component", F.coalesce("component", "volunteer_id"))
    )
    crews = with_group_aggregates(
        components,
        "component",
        source=components,
        crew_id=F.min("volunteer_id"),
        crew_size=F.count("*"),
        crew_events=F.sum("events"),
    )
    return crews.select("volunteer_id", "crew_id", "crew_size", "crew_events").fillna(
        0, "crew_events"
    )


def run_available_volunteers(
    spark: SparkSession, data_dir: str, event_id: int | None = None
) -> DataFrame:
    """List the campaign volunteers not yet scheduled for an event, for one event or all events."""
    return available_volunteers(open_database(spark, data_dir), event_id)


def run_volunteer_schedule_clashes(
    spark: SparkSession, data_dir: str, event_hours: int = 4
) -> DataFrame:
    """Find volunteers who are scheduled for overlapping events."""
    return volunteer_schedule_clashes(open_database(spark, data_dir), event_hours)


def run_volunteer_crews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group volunteers who are connected through events they worked together."""
    return volunteer_crews(open_database(spark, data_dir))
