"""Detect anomalies that constraints do not cover: orphaned records, duplicate entries and inconsistent dates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.database import Database
from almoner.functions.logic import any_of, is_true
from almoner.functions.times import day_of
from almoner.model.tables import MONEY, TABLES
from almoner.operators.frames import union_by_name
from almoner.operators.skew import with_group_aggregates
from almoner.plans.facts import booked_expenses, held_events
from almoner.sources.warehouse import open_database

# Maps each table whose records require an owner to its ownership relationship and amount column, if any.
OWNERSHIP = {
    "org_events": ("holds", "fundraised_amount"),
    "website_posts": ("updates", None),
    "volunteers": ("participates_in", None),
    "expenses": ("incurs", "amount"),
}


def find_unlinked_records(db: Database) -> DataFrame:
    """Return the events, posts, volunteers and expenses that are not linked to an existing owner.

    ``dangling_links`` counts the record's links, none of which reference an existing owner.
    """
    findings = []
    for table, (relationship, amount_column) in OWNERSHIP.items():
        (key,) = TABLES[table].key
        owner_keys = [
            column for column in TABLES[relationship].foreign_keys if column != key
        ]
        has_owner = any_of(F.col(f"{owner_key}_stored") for owner_key in owner_keys)
        links = db.flag_stored(db[relationship], *owner_keys).groupBy(key)
        summary = links.agg(
            F.count("*").alias("links"), F.some(has_owner).alias("owned")
        )
        findings.append(
            db[table]
            .join(summary, key, "left")
            .where(~is_true("owned"))
            .select(
                F.lit(table).alias("table_name"),
                F.col(key).alias("record_id"),
                F.coalesce("links", F.lit(0)).alias("dangling_links"),
                (F.col(amount_column) if amount_column else F.lit(None))
                .cast(MONEY)
                .alias("amount"),
            )
        )
    return union_by_name(findings)


def find_double_entered_deposits(db: Database) -> DataFrame:
    """Return the deposits that duplicate a deposit with a lower id on all other columns.

    Donor, amount and date must be non-null. Campaign and payment method use null-safe equality.
    """
    candidates = db.funds.dropna(subset=["donor_id", "amount", "deposit_date"])
    dedup_key = ["donor_id", "amount", "deposit_date", "campaign_id", "payment_method"]
    matched = with_group_aggregates(
        candidates,
        dedup_key,
        source=candidates,
        original_deposit_id=F.min("deposit_id"),
    )
    duplicates = matched.where(F.col("deposit_id") != F.col("original_deposit_id"))
    return duplicates.select("deposit_id", "original_deposit_id", "donor_id", "amount")


def audit_campaign_dates(db: Database) -> DataFrame:
    """Return campaigns that end before they start, or have events, deposits or expenses outside their date range."""
    expenses = (
        booked_expenses(db)
        .select("campaign_id", "expense_id", "expense_date")
        .distinct()
    )
    sources = {
        "events_outside": held_events(db, "event_time").withColumn(
            "day", day_of("event_time")
        ),
        "deposits_outside": db.funds.withColumn("day", day_of("deposit_date")),
        "expenses_outside": expenses.withColumn("day", day_of("expense_date")),
    }
    activity = union_by_name(
        df.select("campaign_id", "day", F.lit(name).alias("source"))
        for name, df in sources.items()
    )
    daily_counts = (
        activity.dropna()
        .groupBy("campaign_id", "day")
        .agg(*(F.count_if(F.col("source") == name).alias(name) for name in sources))
    )

    is_out_of_range = (F.col("day") < day_of("start_date")) | (
        F.col("day") > day_of("end_date")
    )
    audited = (
        db.campaigns.join(daily_counts, "campaign_id", "left")
        .groupBy(
            "campaign_id",
            is_true(F.col("end_date") < F.col("start_date")).alias("dates_reversed"),
        )
        .agg(
            *(
                F.sum(F.when(is_out_of_range, F.col(name)).otherwise(0)).alias(name)
                for name in sources
            )
        )
    )
    return audited.where(F.col("dates_reversed") | (F.greatest(*sources) > 0))


def run_find_unlinked_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records orphaned by deletions or incomplete data entry."""
    return find_unlinked_records(open_database(spark, data_dir))


def run_find_double_entered_deposits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate deposits."""
    return find_double_entered_deposits(open_database(spark, data_dir))


def run_audit_campaign_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reversed campaign dates and activity outside a campaign's date range."""
    return audit_campaign_dates(open_database(spark, data_dir))
