"""Reports on campaign events, fundraising totals and schedules.

Schedules use two cutoffs. Campaigns are ongoing or past relative to midnight at the start of the ``as_of``
day; events are upcoming or past relative to the exact timestamp.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.database import Database
from almoner.functions.money import sum_or_null
from almoner.functions.times import DEFAULT_AS_OF, day_of, timestamp_literal
from almoner.operators.ordering import rank
from almoner.operators.skew import lookup_join
from almoner.plans.facts import KeyFilter, held_events, apply_key_filter
from almoner.sources.scratch import materialize_if_large
from almoner.sources.warehouse import open_database


def fundraised_per_campaign(db: Database) -> DataFrame:
    """Sum event proceeds by campaign name, merging same-named campaigns. Shared events count in full for each campaign."""
    totals = (
        held_events(db, "fundraised_amount")
        .groupBy("campaign_id")
        .agg(F.sum("fundraised_amount").alias("sum"))
    )
    with_names = totals.join(db.names_by("campaign_id", "campaign_name"), "campaign_id")
    return with_names.groupBy("campaign_name").agg(
        sum_or_null("sum").alias("total_fundraised")
    )


def fundraiser_events(db: Database) -> DataFrame:
    """Return events with a positive ``fundraised_amount``."""
    fundraisers = db.org_events.where(F.col("fundraised_amount") > 0)
    return fundraisers.select(F.col("name").alias("event_name"), "fundraised_amount")


def event_campaigns(db: Database, event_ids: KeyFilter = None) -> DataFrame:
    """Return the ids of all campaigns that hold each event."""
    return apply_key_filter(db.pairs("holds"), "event_id", event_ids).select(
        "event_id", "campaign_id"
    )


def campaign_events(db: Database, campaign_ids: KeyFilter = None) -> DataFrame:
    """Return each campaign's existing events with their location and time."""
    detail_cols = ["name", "location", "event_time"]
    events = apply_key_filter(
        held_events(db, *detail_cols), "campaign_id", campaign_ids
    )
    return events.select("campaign_id", "event_id", *detail_cols)


def ongoing_campaigns(db: Database, as_of: datetime) -> DataFrame:
    """Return campaigns whose inclusive date range contains midnight at the start of the ``as_of`` day."""
    return db.campaigns.where(
        timestamp_literal(as_of.date()).between(F.col("start_date"), F.col("end_date"))
    )


def past_campaigns(db: Database, as_of: datetime) -> DataFrame:
    """Return campaigns that ended before the ``as_of`` day."""
    return db.campaigns.where(F.col("end_date") < timestamp_literal(as_of.date()))


def upcoming_events(db: Database, as_of: datetime) -> DataFrame:
    """Return each ongoing campaign with its events at or after ``as_of``, or with nulls if it has none."""
    return _build_event_schedule(
        db,
        ongoing_campaigns(db, as_of),
        F.col("event_time") >= timestamp_literal(as_of),
    )


def past_events(db: Database, as_of: datetime) -> DataFrame:
    """Return each past campaign with its events before ``as_of``, or with nulls if it has none."""
    return _build_event_schedule(
        db, past_campaigns(db, as_of), F.col("event_time") < timestamp_literal(as_of)
    )


def _build_event_schedule(
    db: Database, campaigns: DataFrame, event_filter: Column
) -> DataFrame:
    campaigns = campaigns.select("campaign_id", F.col("name").alias("campaign_name"))
    events = (
        campaign_events(db).where(event_filter).withColumnRenamed("name", "event_name")
    )
    joined = materialize_if_large(
        lookup_join(events, campaigns, "campaign_id", source=db.holds)
    )
    ranked_events = rank(
        joined, ["campaign_id"], "event_time", "event_rank", source=joined
    )
    campaigns_without_events = campaigns.join(
        joined.select("campaign_id").distinct(), "campaign_id", "left_anti"
    )
    return ranked_events.unionByName(
        campaigns_without_events, allowMissingColumns=True
    ).select(
        "campaign_id",
        "campaign_name",
        "event_id",
        "event_name",
        "location",
        "event_time",
        day_of("event_time").cast("string").alias("event_date"),
        "event_rank",
    )


def run_fundraised_per_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total raised by events for each campaign name."""
    return fundraised_per_campaign(open_database(spark, data_dir))


def run_fundraiser_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the events that raised money."""
    return fundraiser_events(open_database(spark, data_dir))


def run_event_campaigns(
    spark: SparkSession, data_dir: str, event_id: int | None = None
) -> DataFrame:
    """List the campaigns for one event or all events."""
    return event_campaigns(open_database(spark, data_dir), event_id)


def run_campaign_events(
    spark: SparkSession, data_dir: str, campaign_id: int | None = None
) -> DataFrame:
    """List the events for one campaign or all campaigns, one per row."""
    return campaign_events(open_database(spark, data_dir), campaign_id)


def run_ongoing_campaigns(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """List ongoing campaigns."""
    return ongoing_campaigns(open_database(spark, data_dir), as_of)


def run_past_campaigns(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """List campaigns that have ended."""
    return past_campaigns(open_database(spark, data_dir), as_of)


def run_upcoming_events(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """List ongoing campaigns with their upcoming events, ranked earliest first."""
    return upcoming_events(open_database(spark, data_dir), as_of)


def run_past_events(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """List finished campaigns with their past events, ranked earliest first."""
    return past_events(open_database(spark, data_dir), as_of)
