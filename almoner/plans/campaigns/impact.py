"""Impact of events and website posts on campaign donations.

Both reports match records by time proximity. They aggregate deposits by day and union them with the events
or posts into one daily timeline, so a window per campaign replaces a range join.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almoner.database import Database
from almoner.functions.money import difference, or_zero, total
from almoner.functions.times import day_of
from almoner.operators.frames import union_by_name
from almoner.operators.skew import lookup_join
from almoner.plans.facts import daily_deposits, held_events
from almoner.sources.scratch import materialize_if_large
from almoner.sources.warehouse import open_database


def attribute_deposits_to_events(db: Database, days_after: int = 14) -> DataFrame:
    """Aggregate deposits by campaign and attributed event; ``event_id`` is null for unattributed deposits.

    A deposit is attributed to its campaign's latest event on the same day or in the preceding ``days_after`` days.
    Ties on event time are broken by the lowest id.
    """
    # Bitwise NOT reverses the id order and, unlike negation, cannot overflow.
    precedence = F.struct("event_time", F.bitwise_not("event_id"))
    latest_per_day = (
        held_events(db, "event_time")
        .where(F.col("event_time").isNotNull())
        .groupBy("campaign_id", day_of("event_time").alias("day"))
        .agg(F.max_by("event_id", precedence).alias("event_id"))
    )
    events = latest_per_day.select(
        "campaign_id", "day", F.struct("day", "event_id").alias("event")
    )
    timeline = union_by_name([daily_deposits(db.funds), events])
    latest_event = F.max("event").over(
        Window.partitionBy("campaign_id").orderBy(F.asc_nulls_first("day"))
    )
    attributed_event_id = F.when(
        F.datediff("day", "latest.day") <= days_after, F.col("latest.event_id")
    )
    event_totals = (
        timeline.withColumn("latest", latest_event)
        .where(F.col("deposit_count").isNotNull())
        .groupBy("campaign_id", attributed_event_id.alias("event_id"))
        .agg(
            F.sum("deposit_count").alias("deposit_count"), total("total").alias("total")
        )
    )
    return event_totals.join(db.ids("campaign_id"), "campaign_id")


def post_giving_lift(db: Database, days: int = 7) -> DataFrame:
    """Compare campaign donations for ``days`` days before and after each post. The post date counts as after."""
    dated_posts = db.website_posts.select(
        "post_id", day_of("posted_time").alias("day")
    ).dropna()
    posts = materialize_if_large(
        lookup_join(
            db.pairs("updates", "campaign_id"),
            dated_posts,
            "post_id",
            source=db.updates,
        )
    )
    post_days = posts.select(
        "campaign_id", "day", F.lit(True).alias("has_post")
    ).distinct()
    timeline = union_by_name([daily_deposits(db.funds).dropna(subset="day"), post_days])

    window = Window.partitionBy("campaign_id").orderBy(F.unix_date("day"))
    before_window = window.rangeBetween(-days, -1)
    after_window = window.rangeBetween(0, days - 1)
    metrics = {
        "deposits_before": F.coalesce(
            F.sum("deposit_count").over(before_window), F.lit(0)
        ),
        "deposits_after": F.coalesce(
            F.sum("deposit_count").over(after_window), F.lit(0)
        ),
        "total_before": or_zero(F.sum("total").over(before_window)),
        "total_after": or_zero(F.sum("total").over(after_window)),
    }
    post_day_metrics = (
        timeline.withColumns(metrics)
        .where("has_post")
        .select("campaign_id", "day", *metrics)
    )
    return lookup_join(posts, post_day_metrics, ["campaign_id", "day"]).select(
        "campaign_id",
        "post_id",
        *metrics,
        difference("total_after", "total_before").alias("lift")
    )


def run_attribute_deposits_to_events(
    spark: SparkSession, data_dir: str, days_after: int = 14
) -> DataFrame:
    """Attribute deposits to their campaign's latest event to show which events drive donations."""
    return attribute_deposits_to_events(open_database(spark, data_dir), days_after)


def run_post_giving_lift(
    spark: SparkSession, data_dir: str, days: int = 7
) -> DataFrame:
    """Compare a campaign's donations before and after each website post about it."""
    return post_giving_lift(open_database(spark, data_dir), days)
