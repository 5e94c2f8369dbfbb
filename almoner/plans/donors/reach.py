"""Approximate distinct donor counts, using sketches to avoid shuffling donor ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.database import Database
from almoner.functions.times import month_of
from almoner.plans.facts import gifts
from almoner.sources.warehouse import Update, open_database, open_output

# Log2 of the maximum number of sketch entries. Gives a standard error of about 0.8%.
SKETCH_LG_NOM_ENTRIES = 14


def approx_distinct_donors(db: Database) -> DataFrame:
    """Return the exact deposit count and approximate distinct donor count per campaign id.

    A theta sketch retains the smallest hashes. It is compact and exact for small campaigns, and its
    estimate depends only on the set of donors, regardless of row order or duplicates.
    """
    estimate = F.theta_sketch_estimate(
        F.theta_sketch_agg("donor_id", SKETCH_LG_NOM_ENTRIES)
    )
    return db.funds.groupBy("campaign_id").agg(
        F.count("*").alias("deposit_count"), estimate.alias("donor_estimate")
    )


def monthly_donor_summaries(db: Database) -> DataFrame:
    """Return the gift count and a HyperLogLog sketch of donor ids for each month."""
    gifts_by_month = gifts(db).groupBy(month_of("deposit_date").alias("month_start"))
    return gifts_by_month.agg(
        F.count("*").alias("gift_count"),
        F.hll_sketch_agg("donor_id", SKETCH_LG_NOM_ENTRIES).alias("donors"),
    )


def approx_rolling_active_donors(summaries: DataFrame) -> DataFrame:
    """Estimate distinct donors per month and for the 12 months ending with it, using only the summaries."""
    exploded = summaries.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(11))))
    is_current_month = F.col("age") == 0
    rolling_counts = exploded.groupBy(
        F.add_months("month_start", "age").alias("month_start")
    ).agg(
        F.max(F.when(is_current_month, F.col("gift_count"))).alias("gift_count"),
        F.max(F.when(is_current_month, F.hll_sketch_estimate("donors"))).alias(
            "donors_month"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("donors")).alias("donors_12_months"),
    )
    return rolling_counts.dropna(subset="gift_count")


def run_approx_distinct_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct donors per campaign."""
    return approx_distinct_donors(open_database(spark, data_dir))


def run_approx_rolling_active_donors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish monthly donor sketches and use them to estimate monthly and rolling 12-month active donors."""
    warehouse = open_output(spark, data_dir, output_dir)
    summaries = monthly_donor_summaries(open_database(spark, data_dir))
    warehouse.publish(Update(replace={"monthly_donor_summaries": summaries}))
    return approx_rolling_active_donors(warehouse.table("monthly_donor_summaries"))
