"""Reports on campaign managers and their workload."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.database import Database
from almoner.operators.frames import union_by_name
from almoner.operators.ordering import sum_before
from almoner.operators.skew import many_to_many_join, lookup_join, with_group_aggregates
from almoner.plans.facts import campaign_links
from almoner.sources.scratch import materialize, materialize_if_large
from almoner.sources.warehouse import open_database


def managed_events(db: Database) -> DataFrame:
    """Return the names for each combination of manager, managed campaign and campaign event."""
    managers = db.pairs_with(
        "manages", db.names_by("employee_id", "employee_name"), "employee_id"
    )
    assignments = lookup_join(
        managers,
        db.names_by("campaign_id", "campaign_name"),
        "campaign_id",
        source=db.manages,
    )
    events = db.pairs_with("holds", db.names_by("event_id", "event_name"), "event_id")
    joined = many_to_many_join(
        materialize_if_large(assignments), materialize_if_large(events), "campaign_id"
    )
    return joined.select("employee_name", "campaign_name", "event_name")


def manager_workload(db: Database) -> DataFrame:
    """Count each employee's campaigns, distinct events and volunteers, and peak concurrent campaigns."""
    campaign_dates = db.campaigns.select("campaign_id", "start_date", "end_date")
    assignments = materialize(db.pairs_with("manages", campaign_dates, "campaign_id"))
    metrics = (
        union_by_name(
            [
                assignments.select("employee_id", "campaign_id"),
                _count_linked_records(db, assignments),
                _count_concurrent_campaigns(assignments),
            ]
        )
        .groupBy("employee_id")
        .agg(
            F.count("campaign_id").alias("campaign_count"),
            F.sum(F.when(F.col("link") == "holds", F.col("records"))).alias(
                "event_count"
            ),
            F.sum(F.when(F.col("link") == "participates_in", F.col("records"))).alias(
                "volunteer_count"
            ),
            F.max("running").alias("peak_campaigns"),
        )
    )
    return db.names_by("employee_id").join(metrics, "employee_id", "left").fillna(0)


def _count_linked_records(db: Database, assignments: DataFrame) -> DataFrame:
    """Return partial counts (``records``) that sum to the distinct linked ids per employee and ``link``.

    An employee's largest campaign contributes its count directly; only the others are expanded to find
    additional ids. This avoids replicating the rows of a very large campaign once per manager.
    """
    join_keys = ["link", "campaign_id"]
    links = materialize(campaign_links(db, "holds", "participates_in"))
    with_counts = lookup_join(
        assignments,
        links.groupBy(*join_keys).agg(F.count("*").alias("records")),
        "campaign_id",
    )
    with_largest = with_group_aggregates(
        with_counts,
        ["employee_id", "link"],
        largest=F.max(F.struct("records", "campaign_id")),
    )
    campaign_counts = materialize(
        with_largest.select(
            "employee_id",
            *join_keys,
            "records",
            F.col("largest.campaign_id").alias("largest_id")
        )
    )
    is_largest = F.col("campaign_id") == F.col("largest_id")
    other_links = many_to_many_join(
        campaign_counts.where(~is_largest), links, join_keys
    ).select(
        "employee_id", "link", F.col("largest_id").alias("campaign_id"), "record_id"
    )
    additional_links = lookup_join(
        other_links.distinct(), links, [*join_keys, "record_id"], "left_anti"
    )
    partial_counts = union_by_name(
        [
            campaign_counts.where(is_largest),
            additional_links.withColumn("records", F.lit(1)),
        ]
    )
    return partial_counts.select("employee_id", "link", "records")


def _count_concurrent_campaigns(assignments: DataFrame) -> DataFrame:
    """Count each employee's active campaigns whenever one of them starts or ends."""
    valid_intervals = assignments.where(F.col("start_date") <= F.col("end_date"))
    boundaries = (
        valid_intervals.unpivot(
            "employee_id", ["start_date", "end_date"], "edge", "moment"
        )
        .groupBy("employee_id", "moment")
        .agg(
            F.count_if(F.col("edge") == "start_date").alias("starting"),
            F.count_if(F.col("edge") == "end_date").alias("ending"),
        )
    )
    running_totals = sum_before(
        boundaries,
        ["employee_id"],
        ["moment"],
        still_open=F.col("starting") - F.col("ending"),
    )
    return running_totals.select(
        "employee_id", (F.col("still_open") + F.col("starting")).alias("running")
    )


def run_managed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """List campaigns and their events by manager."""
    return managed_events(open_database(spark, data_dir))


def run_manager_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the campaigns, events and volunteers that each employee manages."""
    return manager_workload(open_database(spark, data_dir))
