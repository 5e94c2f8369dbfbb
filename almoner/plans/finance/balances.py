"""Inflows, outflows and balances by campaign, day and month."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almoner.database import Database
from almoner.functions.money import (
    balance_label,
    bar_length,
    difference,
    or_zero,
    total,
)
from almoner.functions.times import day_of, month_number, month_of
from almoner.operators.frames import union_by_name
from almoner.plans.facts import (
    booked_expenses,
    cash_movements,
    aggregate_cash_flows,
    held_events,
)
from almoner.sources.warehouse import open_database


def fund_inflows(db: Database) -> DataFrame:
    """Sum deposits by campaign id. Deposits without a campaign are grouped under null."""
    return db.funds.groupBy("campaign_id").agg(total("amount").alias("inflow"))


def fund_outflows(db: Database) -> DataFrame:
    """Sum booked expenses by campaign id. Office and employee expenses are grouped under null."""
    return (
        booked_expenses(db).groupBy("campaign_id").agg(total("amount").alias("outflow"))
    )


def with_net_balance(inflows: DataFrame, outflows: DataFrame) -> DataFrame:
    """Add ``outflow`` and ``net_balance``. The null-safe join nets unassigned deposits against overhead."""
    renamed_outflows = outflows.withColumnRenamed("campaign_id", "spender_id")
    return (
        inflows.join(
            renamed_outflows,
            F.col("campaign_id").eqNullSafe(F.col("spender_id")),
            "left",
        )
        .select(*inflows.columns, or_zero("outflow").alias("outflow"))
        .withColumn("net_balance", difference("inflow", "outflow"))
    )


def fund_balance(db: Database) -> DataFrame:
    """Return the inflow, outflow and net balance for each campaign id that has a deposit."""
    return with_net_balance(fund_inflows(db), fund_outflows(db)).withColumn(
        "is_negative", F.col("net_balance") < 0
    )


def fund_balance_bars(db: Database, per_mark: int = 1000) -> DataFrame:
    """Convert fund balances to bar chart lengths, with one mark per whole multiple of ``per_mark``."""
    return fund_balance(db).select(
        "campaign_id",
        "inflow",
        "outflow",
        bar_length("inflow", per_mark).alias("inflow_marks"),
        bar_length("outflow", per_mark).alias("outflow_marks"),
        bar_length("net_balance", per_mark).alias("net_marks"),
        balance_label(F.col("net_balance")).alias("net_label"),
    )


def reconcile_campaign_money(db: Database) -> DataFrame:
    """Reconcile each campaign's booked expenses with its stated cost, and its event revenue with its deposits."""
    totals = (
        union_by_name([cash_movements(db), held_events(db, "fundraised_amount")])
        .groupBy("campaign_id")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("inflow", "outflow", "fundraised_amount")
            )
        )
    )
    measures = db.campaigns.join(totals, "campaign_id", "left").select(
        "campaign_id",
        F.col("cost").alias("stated_cost"),
        or_zero("outflow").alias("booked_expenses"),
        or_zero("fundraised_amount").alias("event_takings"),
        or_zero("inflow").alias("deposits"),
    )
    return measures.select(
        "campaign_id",
        "stated_cost",
        "booked_expenses",
        difference("booked_expenses", "stated_cost").alias("over_budget"),
        "event_takings",
        "deposits",
        difference("event_takings", "deposits").alias("income_gap"),
    )


def campaign_daily_ledger(db: Database) -> DataFrame:
    """Return each campaign's inflow, outflow and closing balance for every day with a transaction."""
    movements = cash_movements(db).dropna(subset=["campaign_id", "time"])
    daily_flows = aggregate_cash_flows(
        movements,
        "campaign_id",
        day_of("time").alias("ledger_date"),
        spread_by="campaign_id",
    )
    running_window = Window.partitionBy("campaign_id").orderBy("ledger_date")
    ledger = daily_flows.withColumn(
        "closing_balance",
        or_zero(F.sum(difference("inflow", "outflow")).over(running_window)),
    )
    # Join last to reuse the window's sort order.
    return ledger.join(db.ids("campaign_id"), "campaign_id")


def monthly_cash_flow(db: Database) -> DataFrame:
    """Return the organisation's monthly income, spending and running balance, including months with no activity.

    Each expense is counted once, regardless of who incurs it. All steps after the first aggregation
    operate on one row per month.
    """
    deposits = db.funds.select(
        month_of("deposit_date").alias("month_start"), F.col("amount").alias("inflow")
    )
    costs = db.expenses.select(
        month_of("expense_date").alias("month_start"), F.col("amount").alias("outflow")
    )
    active_months = aggregate_cash_flows(
        union_by_name([deposits, costs]).dropna(subset="month_start"), "month_start"
    )

    month_window = Window.orderBy("month_start")
    missing_month_count = (
        month_number(F.lead("month_start").over(month_window))
        - month_number("month_start")
        - 1
    )
    month_offset = F.col("gap")
    all_months = (
        active_months.withColumn("gap", F.coalesce(missing_month_count, F.lit(0)))
        .withColumn("gap", F.explode(F.sequence(F.lit(0), month_offset)))
        .select(
            F.add_months("month_start", month_offset).alias("month_start"),
            *(
                or_zero(F.when(month_offset == 0, F.col(flow))).alias(flow)
                for flow in ("inflow", "outflow")
            ),
        )
    )
    return all_months.withColumn("net", difference("inflow", "outflow")).withColumns(
        {
            "running_balance": or_zero(F.sum("net").over(month_window)),
            "inflow_year_before": F.lag("inflow", 12).over(month_window),
        }
    )


def run_fund_inflows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total deposits per campaign."""
    return fund_inflows(open_database(spark, data_dir))


def run_fund_outflows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total expenses per campaign, including campaigns with no deposits."""
    return fund_outflows(open_database(spark, data_dir))


def run_fund_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fund report: inflow, outflow and net balance per campaign."""
    return fund_balance(open_database(spark, data_dir))


def run_fund_balance_bars(
    spark: SparkSession, data_dir: str, per_mark: int = 1000
) -> DataFrame:
    """Return the fund report as bar chart data."""
    return fund_balance_bars(open_database(spark, data_dir), per_mark)


def run_reconcile_campaign_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each campaign's expenses with its budget, and its event revenue with its deposits."""
    return reconcile_campaign_money(open_database(spark, data_dir))


def run_campaign_daily_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's daily balance."""
    return campaign_daily_ledger(open_database(spark, data_dir))


def run_monthly_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly cash flow for the whole organisation."""
    return monthly_cash_flow(open_database(spark, data_dir))
