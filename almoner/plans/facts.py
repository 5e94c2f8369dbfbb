"""Fact datasets and helpers shared across reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.database import Database
from almoner.functions.money import sum_in_parts, total, combine_sum_parts
from almoner.functions.times import day_of
from almoner.model.tables import TABLES
from almoner.operators.frames import union_by_name
from almoner.operators.skew import lookup_join
from almoner.sources.sizes import repartition_by_input_size

# Selects the records in a report: a DataFrame of ids, a single id, or None for all records.
KeyFilter = DataFrame | int | None


def gifts(db: Database) -> DataFrame:
    """Return deposits with a non-null donor id, a non-null date and a positive amount.

    Reports check that the donor exists after aggregating, when there are fewer rows to join.
    """
    return db.funds.where(
        F.col("donor_id").isNotNull()
        & F.col("deposit_date").isNotNull()
        & (F.col("amount") > 0)
    )


def giving_by_donor(db: Database, gifts_df: DataFrame, *periods: Column) -> DataFrame:
    """Return the last gift date, gift count and total per existing donor and, optionally, per period."""
    totals = gifts_df.groupBy("donor_id", *periods).agg(
        F.max("deposit_date").alias("last_gift"),
        F.count("*").alias("gift_count"),
        total("amount").alias("total"),
    )
    return totals.join(db.ids("donor_id"), "donor_id", "left_semi")


def daily_deposits(funds: DataFrame) -> DataFrame:
    """Return the deposit count and total per campaign id and ``day``, which is null for undated deposits.

    Each campaign has at most one row per day, so a window partitioned by campaign is safe even for hot keys.
    """
    return (
        funds.where(F.col("campaign_id").isNotNull())
        .groupBy("campaign_id", day_of("deposit_date").alias("day"))
        .agg(F.count("*").alias("deposit_count"), total("amount").alias("total"))
    )


def booked_expenses(db: Database) -> DataFrame:
    """Add the expense amount and date to each ``incurs`` row. The table has no key, so duplicates are kept."""
    return lookup_join(
        db.incurs,
        db.expenses.select("expense_id", "amount", "expense_date"),
        "expense_id",
    )


def cash_movements(db: Database) -> DataFrame:
    """Union deposits (``inflow``) and booked expenses (``outflow``), each with a campaign id and ``time``."""
    deposits = db.funds.select(
        "campaign_id",
        F.col("deposit_date").alias("time"),
        F.col("amount").alias("inflow"),
    )
    costs = booked_expenses(db).select(
        "campaign_id",
        F.col("expense_date").alias("time"),
        F.col("amount").alias("outflow"),
    )
    return deposits.unionByName(costs, allowMissingColumns=True)


def aggregate_cash_flows(
    movements: DataFrame, *keys: Column | str, spread_by: str | None = None
) -> DataFrame:
    """Sum ``inflow`` and ``outflow`` by ``keys``, defaulting to 0.

    ``spread_by`` is the partition key for a downstream window or join. Repartitioning happens before the
    sum parts are combined, while they are still narrow.
    """
    sum_parts = movements.groupBy(*keys).agg(
        *sum_in_parts("inflow"), *sum_in_parts("outflow")
    )
    if spread_by:
        sum_parts = repartition_by_input_size(sum_parts, spread_by)
    totals = [combine_sum_parts(flow).alias(flow) for flow in ("inflow", "outflow")]
    return sum_parts.select(*sum_parts.columns[: len(keys)], *totals)


def held_events(db: Database, *columns: str) -> DataFrame:
    """Return distinct pairs of campaign id and existing event, with the given event columns."""
    return db.pairs_with(
        "holds", db.org_events.select("event_id", *columns), "event_id"
    )


def campaign_links(db: Database, *relationships: str) -> DataFrame:
    """Return distinct ``(link, campaign_id, record_id)`` rows from the given campaign relationship tables."""
    links = union_by_name(db.scans([TABLES[name] for name in relationships]).values())
    record_id = F.coalesce(*links.drop("table_name", "campaign_id").columns).alias(
        "record_id"
    )
    return (
        links.select(F.col("table_name").alias("link"), "campaign_id", record_id)
        .dropna()
        .distinct()
    )


def distinct_request_values(requests: DataFrame, kind: str, *columns: str) -> DataFrame:
    """Return the distinct values of ``columns`` for requests of the given kind."""
    return requests.where(F.col("kind") == kind).select(*columns).distinct()


def apply_key_filter(df: DataFrame, key: str, key_filter: KeyFilter) -> DataFrame:
    """Return rows whose ``key`` matches ``key_filter``. A single id is pushed down to the file scan."""
    if isinstance(key_filter, DataFrame):
        return lookup_join(df, key_filter.select(key).distinct(), key, "left_semi")
    return df if key_filter is None else df.where(F.col(key) == key_filter)
