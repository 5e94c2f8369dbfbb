"""Donor retention and giving streaks.

Gifts are pre-aggregated by donor and period, so each window partition holds one row per year or month
regardless of how many gifts the donor made.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almoner.database import Database
from almoner.functions.money import total
from almoner.functions.times import DEFAULT_AS_OF, month_number, month_of
from almoner.plans.facts import gifts, giving_by_donor
from almoner.sources.warehouse import open_database


def donor_retention_cohorts(db: Database) -> DataFrame:
    """Count active donors, and those retained from the previous year, by first-gift cohort and gift year."""
    yearly_giving = giving_by_donor(
        db, gifts(db), F.year("deposit_date").alias("gift_year")
    )
    donor_window = Window.partitionBy("donor_id").orderBy("gift_year")
    with_retention = yearly_giving.withColumns(
        {
            "cohort_year": F.min("gift_year").over(donor_window),
            "retained": F.lag("gift_year").over(donor_window) == F.col("gift_year") - 1,
        }
    )
    cohorts = with_retention.groupBy("cohort_year", "gift_year").agg(
        F.count("*").alias("active_donors"),
        F.count_if("retained").alias("retained_donors"),
        total("total").alias("total"),
    )
    cohort_size = F.max("active_donors").over(Window.partitionBy("cohort_year"))
    return cohorts.select(
        "cohort_year",
        "gift_year",
        cohort_size.alias("cohort_size"),
        "active_donors",
        "retained_donors",
        "total",
    )


def monthly_giving_streaks(
    db: Database, as_of: datetime, min_months: int = 3
) -> DataFrame:
    """Find streaks of consecutive months with a gift. A streak is active if it reaches the month before ``as_of``."""
    monthly_giving = giving_by_donor(
        db, gifts(db), month_of("deposit_date").alias("month")
    )
    # Gaps and islands: month number minus row number is constant within a streak, so it identifies the streak.
    streak_id = month_number("month") - F.row_number().over(
        Window.partitionBy("donor_id").orderBy("month")
    )
    streaks = (
        monthly_giving.withColumn("run", streak_id)
        .groupBy("donor_id", "run")
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            F.count("*").alias("month_count"),
            total("total").alias("total"),
        )
    )
    is_active = month_number("last_month") >= month_number(F.lit(as_of.date())) - 1
    return (
        streaks.where(F.col("month_count") >= min_months)
        .drop("run")
        .withColumn("still_giving", is_active)
    )


def run_donor_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track retention for each yearly cohort of new donors."""
    return donor_retention_cohorts(open_database(spark, data_dir))


def run_monthly_giving_streaks(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    min_months: int = 3,
) -> DataFrame:
    """List donors' monthly giving streaks and whether each is still active."""
    return monthly_giving_streaks(open_database(spark, data_dir), as_of, min_months)
