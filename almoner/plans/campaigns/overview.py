"""Campaign details and summary metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.database import Database
from almoner.functions.money import or_zero, total
from almoner.functions.times import SECONDS_PER_DAY, elapsed
from almoner.operators.frames import union_by_name
from almoner.operators.skew import lookup_join
from almoner.plans.campaigns.events import campaign_events
from almoner.plans.facts import (
    KeyFilter,
    booked_expenses,
    campaign_links,
    distinct_request_values,
    apply_key_filter,
)
from almoner.plans.volunteers.records import campaign_roster
from almoner.sources.warehouse import Update, open_database, open_output, read_requests

# Maps each linked-record count in the scorecard to its relationship table.
LINK_COUNTS = {
    "event_count": "holds",
    "volunteer_count": "participates_in",
    "manager_count": "manages",
    "post_count": "updates",
}


def above_average_campaigns(db: Database) -> DataFrame:
    """Return campaigns that cost strictly more than the mean of all non-null costs.

    Spark rounds the mean of decimals, so the comparison avoids division.
    """
    cost_stats = db.campaigns.agg(
        F.struct(F.count("cost").alias("count"), F.sum("cost").alias("sum"))
    ).scalar()
    return db.campaigns.where(
        F.col("cost") * cost_stats["count"] > cost_stats["sum"]
    ).select(
        F.col("name").alias("campaign_name"), F.col("cost").alias("expensive_campaigns")
    )


def campaign_durations(db: Database) -> DataFrame:
    """Return each campaign's duration in whole 24-hour days; negative if it ends before it starts."""
    days = elapsed(F.col("start_date"), F.col("end_date"), SECONDS_PER_DAY)
    return db.campaigns.select(
        F.col("name").alias("campaign_name"), days.alias("campaign_duration")
    )


def campaign_lookup(db: Database, requests: DataFrame) -> DataFrame:
    """Left-join ``requests`` to campaign details on ``campaign_id`` and add a ``found`` flag."""
    detail_cols = ["name", "description", "cost", "start_date", "end_date"]
    joined = lookup_join(
        requests, db.campaigns.withColumn("found", F.lit(True)), "campaign_id", "left"
    )
    return joined.select(
        *requests.columns, F.col("found").isNotNull().alias("found"), *detail_cols
    )


def campaign_state(db: Database, campaign_ids: KeyFilter = None) -> DataFrame:
    """Return one row per campaign, with arrays of all its volunteers and events sorted by id.

    The arrays are collected in full, so the largest row must fit in a task's memory. ``campaign_roster`` and
    ``campaign_events`` return the same entries as rows and have no such limit.
    """
    state = apply_key_filter(db.campaigns, "campaign_id", campaign_ids).select(
        "campaign_id", "name", "description", "cost", "start_date", "end_date"
    )
    array_sources = {
        "volunteers": campaign_roster(db, campaign_ids),
        "events": campaign_events(db, campaign_ids),
    }
    for name, entries in array_sources.items():
        entry = F.struct(*entries.drop("campaign_id").columns)
        arrays = entries.groupBy("campaign_id").agg(
            F.sort_array(F.collect_list(entry)).alias(name)
        )
        state = state.join(arrays, "campaign_id", "left").withColumn(
            name, F.coalesce(name, F.array())
        )
    return state


def campaign_scorecard(db: Database) -> DataFrame:
    """Compute financial, participation and activity metrics per campaign.

    The sources are unioned and aggregated rather than joined, so join fan-out cannot inflate the metrics.
    """
    donor_totals = db.funds.groupBy("campaign_id", "donor_id").agg(
        F.count("*").alias("deposits"), F.sum("amount").alias("inflow")
    )
    expenses = booked_expenses(db).select(
        "campaign_id", F.col("amount").alias("outflow")
    )
    metrics = (
        union_by_name(
            [donor_totals, expenses, campaign_links(db, *LINK_COUNTS.values())]
        )
        .groupBy("campaign_id")
        .agg(
            F.sum("deposits").alias("deposit_count"),
            F.count("donor_id").alias("donor_count"),
            total("inflow").alias("inflow"),
            total("outflow").alias("outflow"),
            *(
                F.count_if(F.col("link") == link).alias(count_col)
                for count_col, link in LINK_COUNTS.items()
            ),
        )
    )
    inflow = F.col("inflow").cast("double")
    outflow = F.col("outflow").cast("double")
    return (
        db.names_by("campaign_id")
        .join(metrics, "campaign_id", "left")
        .fillna(0, ["deposit_count", "donor_count", *LINK_COUNTS])
        .withColumns({"inflow": or_zero("inflow"), "outflow": or_zero("outflow")})
        .withColumn("cost_ratio", F.when(inflow > 0, outflow / inflow))
    )


def run_above_average_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List campaigns that cost more than the average."""
    return above_average_campaigns(open_database(spark, data_dir))


def run_campaign_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration of each campaign in whole days."""
    return campaign_durations(open_database(spark, data_dir))


def run_campaign_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the campaign for each view_campaign request and flag whether it was found."""
    requests = distinct_request_values(
        read_requests(spark, data_dir), "view_campaign", "request_id", "campaign_id"
    )
    return campaign_lookup(open_database(spark, data_dir), requests)


def run_campaign_state(
    spark: SparkSession, data_dir: str, campaign_id: int | None = None
) -> DataFrame:
    """Return one campaign or all campaigns with nested volunteers and events."""
    return campaign_state(open_database(spark, data_dir), campaign_id)


def run_campaign_scorecard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one row of financial, participation and activity metrics per campaign."""
    warehouse = open_output(spark, data_dir, output_dir)
    warehouse.publish(
        Update(
            replace={
                "campaign_scorecard": campaign_scorecard(open_database(spark, data_dir))
            }
        )
    )
    return warehouse.table("campaign_scorecard")
