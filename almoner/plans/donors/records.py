"""Donor listings and donation history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.database import Database
from almoner.operators.ordering import rank
from almoner.operators.skew import lookup_join
from almoner.plans.facts import KeyFilter, distinct_request_values, apply_key_filter
from almoner.sources.scratch import materialize_if_large
from almoner.sources.warehouse import open_database, read_requests


def donor_directory(db: Database) -> DataFrame:
    """Return all donors with their staff-assigned tier."""
    return db.donors.select("donor_id", "name", "tier")


def donor_history(db: Database, donor_ids: KeyFilter = None) -> DataFrame:
    """Return each donor's deposits to existing campaigns, ranked by date descending with nulls first."""
    deposits = apply_key_filter(
        db.funds.dropna(subset="donor_id"), "donor_id", donor_ids
    )
    if donor_ids is not None:
        deposits = materialize_if_large(deposits.drop("payment_method"))
    with_names = lookup_join(
        deposits, db.names_by("campaign_id", "campaign_name"), "campaign_id"
    )
    history = with_names.select(
        "deposit_id", "donor_id", "amount", "deposit_date", "campaign_name"
    )
    return rank(
        history,
        ["donor_id"],
        "deposit_date",
        "deposit_rank",
        descending=True,
        source=deposits,
    )


def donor_members(db: Database) -> DataFrame:
    """Return names shared by a member and a donor with a deposit. The comparison is null-safe."""
    donors_with_deposits = db.donors.join(
        db.funds.select("donor_id").distinct(), "donor_id", "left_semi"
    )
    roles = donors_with_deposits.select("name", F.lit(True).alias("gave")).unionAll(
        db.members.select("name", F.lit(False))
    )
    # Partial aggregation combines frequent names before the shuffle, which the join used by INTERSECT would not.
    return (
        roles.groupBy("name")
        .agg((F.min("gave") != F.max("gave")).alias("both"))
        .where("both")
        .select("name")
    )


def multi_campaign_donors(db: Database) -> DataFrame:
    """Return distinct (donor name, campaign name) pairs for donors with deposits under multiple campaign ids."""
    donor_campaigns = materialize_if_large(
        db.funds.select("donor_id", "campaign_id").dropna().distinct()
    )
    multi_campaign_counts = (
        donor_campaigns.groupBy("donor_id").count().where(F.col("count") > 1)
    )
    donors = db.names_by("donor_id", "donor_name").join(
        multi_campaign_counts, "donor_id", "left_semi"
    )
    campaigns = db.names_by("campaign_id", "donated_campaigns")
    with_names = lookup_join(
        lookup_join(donor_campaigns, donors, "donor_id"),
        campaigns,
        "campaign_id",
        source=donor_campaigns,
    )
    return with_names.select("donor_name", "donated_campaigns").distinct()


def donors_supporting_events(db: Database) -> DataFrame:
    """Return campaign donors who support events but are not volunteers, matching on exact name."""
    event_support = lookup_join(
        db.pairs("supports", "event_id"),
        db.names_by("member_id"),
        "member_id",
        source=db.supports,
    )
    volunteer_names = db.volunteers.select("name", F.lit(True).alias("volunteers"))
    supporters = (
        event_support.unionByName(volunteer_names, allowMissingColumns=True)
        .groupBy("name")
        .agg(
            F.count_distinct("event_id").alias("events_supported"),
            F.count("volunteers").alias("volunteers"),
        )
        .where(F.col("volunteers") == 0)
    )
    campaign_donor_ids = (
        db.only_stored(db.funds.select("campaign_id", "donor_id"), "campaign_id")
        .select("donor_id")
        .distinct()
    )
    campaign_donors = db.names_by("donor_id").join(
        campaign_donor_ids, "donor_id", "left_semi"
    )
    return lookup_join(campaign_donors, supporters, "name", source=db.donors).select(
        "donor_id", "name", "events_supported"
    )


def run_donor_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all donors with their tier."""
    return donor_directory(open_database(spark, data_dir))


def run_donor_history(
    spark: SparkSession, data_dir: str, donor_id: int | None = None
) -> DataFrame:
    """Return deposits ranked newest first for one donor, or for all donors in view_donor requests."""
    requested_ids = (
        distinct_request_values(
            read_requests(spark, data_dir), "view_donor", "donor_id"
        )
        if donor_id is None
        else donor_id
    )
    return donor_history(open_database(spark, data_dir), requested_ids)


def run_donor_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return names shared by a member and a donor with a deposit."""
    return donor_members(open_database(spark, data_dir))


def run_multi_campaign_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return donors who gave to multiple campaigns, along with those campaigns."""
    return multi_campaign_donors(open_database(spark, data_dir))


def run_donors_supporting_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return donors who also support events but are not volunteers."""
    return donors_supporting_events(open_database(spark, data_dir))
