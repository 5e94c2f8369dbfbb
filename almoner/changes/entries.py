"""Insert new campaigns, events, expenses and donations.

An accepted request contains the columns of all its target tables, and each table selects its columns by name.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.changes.change import Change, apply_log
from almoner.changes.judging import (
    accepted,
    is_dangling_key,
    assign_status,
    null_unless_accepted,
    assign_ids,
    missing,
    get_typed_requests,
)
from almoner.database import Database
from almoner.model.tables import MONEY, TABLES
from almoner.sources.warehouse import Update


def validate_campaigns(requests: DataFrame) -> DataFrame:
    """Validate that new campaigns have well-formed fields. Date ordering is not checked."""
    typed_requests = get_typed_requests(requests, "create_campaign").withColumn(
        "cost", F.col("amount")
    )
    return assign_status(typed_requests, bad_value=F.col("bad_value"))


def validate_campaign_entries(
    db: Database, requests: DataFrame, kind: str
) -> DataFrame:
    """Validate that event or expense requests are well-formed and reference an existing campaign."""
    typed_requests = db.flag_stored(get_typed_requests(requests, kind), "campaign_id")
    return assign_status(
        typed_requests,
        bad_value=F.col("bad_value"),
        unknown_campaign=missing("campaign_id"),
    )


def validate_donations(db: Database, requests: DataFrame) -> DataFrame:
    """Validate donation requests. Donor and campaign ids are optional, but must exist when provided."""
    return assign_status(
        db.flag_stored(
            get_typed_requests(requests, "add_donation"), "campaign_id", "donor_id"
        ),
        bad_value=F.col("bad_value"),
        unknown_campaign=is_dangling_key("campaign_id"),
        unknown_donor=is_dangling_key("donor_id"),
    )


def with_zero_fundraised_amount(events: DataFrame) -> DataFrame:
    return events.withColumn("fundraised_amount", F.lit(0).cast(MONEY))


def create_campaigns(db: Database, requests: DataFrame) -> Change:
    """Insert campaigns and record each campaign's cost as a linked expense."""
    validated = assign_ids(db, validate_campaigns(requests), "campaigns", "expenses")
    outcome_columns = [
        "campaign_id",
        "expense_id",
        "name",
        "cost",
        "start_date",
        "end_date",
        "expense_date",
    ]
    return _build_insert_change(
        db, validated, outcome_columns, into=["campaigns", "expenses", "incurs"]
    )


def add_events(db: Database, requests: DataFrame) -> Change:
    """Insert events with a zero ``fundraised_amount`` and link each to its campaign."""
    validated = with_zero_fundraised_amount(
        assign_ids(
            db, validate_campaign_entries(db, requests, "add_event"), "org_events"
        )
    )
    outcome_columns = [
        "event_id",
        "campaign_id",
        "name",
        "location",
        "event_time",
        "fundraised_amount",
    ]
    return _build_insert_change(
        db, validated, outcome_columns, into=["org_events", "holds"]
    )


def add_campaign_expenses(db: Database, requests: DataFrame) -> Change:
    """Insert expenses and link each to its campaign, but not to an office or employee."""
    validated = assign_ids(
        db, validate_campaign_entries(db, requests, "add_expense"), "expenses"
    )
    outcome_columns = [
        "expense_id",
        "campaign_id",
        "amount",
        "expense_date",
        "purpose",
        "expense_type",
    ]
    return _build_insert_change(
        db, validated, outcome_columns, into=["expenses", "incurs"]
    )


def add_donations(db: Database, requests: DataFrame) -> Change:
    """Insert donations as deposits. Zero and negative amounts are allowed."""
    validated = assign_ids(db, validate_donations(db, requests), "funds")
    return _build_insert_change(db, validated, db.funds.columns, into=["funds"])


def _build_insert_change(
    db: Database, validated: DataFrame, outcome_columns: list[str], into: list[str]
) -> Change:
    outcomes = validated.select(
        "request_id", "status", *null_unless_accepted(*outcome_columns)
    )
    accepted_count = accepted(validated).count()
    last_ids = {
        name: db.last_id(name) + accepted_count
        for name in into
        if TABLES[name].is_numbered
    }
    return Change(
        outcomes,
        Update(append=dict.fromkeys(into, accepted(validated)), last_ids=last_ids),
    )


def run_create_campaigns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Create the requested campaigns and record their costs."""
    return apply_log(spark, data_dir, output_dir, create_campaigns, strict)


def run_add_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Add the requested events to existing campaigns."""
    return apply_log(spark, data_dir, output_dir, add_events, strict)


def run_add_campaign_expenses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Record the submitted expenses against their campaigns."""
    return apply_log(spark, data_dir, output_dir, add_campaign_expenses, strict)


def run_add_donations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Validate the submitted donations and insert them as deposits."""
    return apply_log(spark, data_dir, output_dir, add_donations, strict)
