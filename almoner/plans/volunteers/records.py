"""Volunteer listings and campaign participation history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.database import Database
from almoner.operators.skew import lookup_join
from almoner.plans.facts import KeyFilter, distinct_request_values, apply_key_filter
from almoner.sources.warehouse import open_database, read_requests


def volunteer_directory(db: Database) -> DataFrame:
    """Return all volunteers with their contact details."""
    return db.volunteers.select("volunteer_id", "name", "contact_info")


def volunteer_leaderboard(db: Database) -> DataFrame:
    """Return all volunteers sorted by stored participation count, descending with nulls first.

    The count has low cardinality. Breaking ties by id lets the sort split each value across partitions.
    """
    return db.volunteers.orderBy(
        F.desc_nulls_first("num_participated_in"), "volunteer_id"
    ).select(
        F.col("name").alias("volunteer_name"),
        F.col("num_participated_in").alias("num_campaigns_participated_in"),
    )


def volunteers_per_campaign(db: Database) -> DataFrame:
    """Count volunteers for each campaign that has any. Campaigns with the same name are kept separate."""
    counts = (
        db.pairs("participates_in")
        .groupBy("campaign_id")
        .agg(F.count("*").alias("volunteer_count"))
    )
    with_names = counts.join(db.names_by("campaign_id", "campaign_name"), "campaign_id")
    return with_names.select("campaign_name", "volunteer_count")


def campaign_roster(db: Database, campaign_ids: KeyFilter = None) -> DataFrame:
    """Return the volunteers enrolled in each campaign, with their contact details."""
    enrolments = apply_key_filter(
        db.pairs("participates_in"), "campaign_id", campaign_ids
    )
    roster = lookup_join(
        enrolments, volunteer_directory(db), "volunteer_id", source=db.participates_in
    )
    return roster.select("campaign_id", "volunteer_id", "name", "contact_info")


def volunteer_history(db: Database, keys: DataFrame) -> DataFrame:
    """Return the campaigns of the volunteers matching each ``lookup_key``.

    An all-digit key is treated as an id. Any other key matches all volunteers with that exact name.
    """
    key = F.col("lookup_key")
    keys = keys.select(key).distinct()
    is_id = key.rlike(r"\A[0-9]+\z")
    volunteers = db.names_by("volunteer_id", "volunteer_name")
    id_matches = lookup_join(
        keys.where(is_id).withColumn("volunteer_id", key.try_cast("long")),
        volunteers,
        "volunteer_id",
    )
    name_matches = lookup_join(
        volunteers,
        keys.where(~is_id).withColumn("volunteer_name", key),
        "volunteer_name",
    )
    enrolments = db.pairs_with(
        "participates_in", id_matches.unionByName(name_matches), "volunteer_id"
    )
    with_names = lookup_join(
        enrolments,
        db.names_by("campaign_id", "campaign_name"),
        "campaign_id",
        source=db.participates_in,
    )
    return with_names.select(
        "lookup_key", "volunteer_id", "volunteer_name", "campaign_id", "campaign_name"
    )


def run_volunteer_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all volunteers with their contact details."""
    return volunteer_directory(open_database(spark, data_dir))


def run_volunteer_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all volunteers sorted by participation count."""
    return volunteer_leaderboard(open_database(spark, data_dir))


def run_volunteers_per_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count volunteers per campaign."""
    return volunteers_per_campaign(open_database(spark, data_dir))


def run_campaign_roster(
    spark: SparkSession, data_dir: str, campaign_id: int | None = None
) -> DataFrame:
    """Return the volunteers for one campaign, or for all campaigns in view_campaign requests."""
    requested_ids = campaign_id
    if campaign_id is None:
        requested_ids = distinct_request_values(
            read_requests(spark, data_dir), "view_campaign", "campaign_id"
        )
    return campaign_roster(open_database(spark, data_dir), requested_ids)


def run_volunteer_history(
    spark: SparkSession, data_dir: str, volunteer: str | None = None
) -> DataFrame:
    """Return the campaigns for a volunteer id or name, or for all volunteers in view_volunteer requests."""
    if volunteer is None:
        keys = distinct_request_values(
            read_requests(spark, data_dir), "view_volunteer", "lookup_key"
        )
    else:
        keys = spark.range(1).select(F.lit(volunteer).alias("lookup_key"))
    return volunteer_history(open_database(spark, data_dir), keys)
