"""Expense reports by type, campaign and office."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.database import Database
from almoner.functions.money import TOTAL, or_zero, total, sum_or_null
from almoner.operators.frames import union_by_name
from almoner.operators.ordering import with_group_position
from almoner.plans.facts import booked_expenses
from almoner.sources.scratch import materialize
from almoner.sources.warehouse import open_database

_CENTS_TYPE = "decimal(25,0)"


def expense_breakdown(db: Database) -> DataFrame:
    """Sum all expenses by raw (unnormalised) expense type and add the total as a formatted string."""
    totals = db.expenses.groupBy("expense_type").agg(
        sum_or_null("amount").alias("total")
    )
    return totals.withColumn("total_text", F.format_number("total", 2))


def expenses_by_type(db: Database) -> DataFrame:
    """Return expense totals by type, sorted by total descending with nulls first."""
    totals = expense_breakdown(db).select(
        "expense_type", F.col("total").alias("total_expenses")
    )
    return totals.orderBy(F.desc_nulls_first("total_expenses"), "expense_type")


def campaign_total_cost(db: Database) -> DataFrame:
    """Sum booked expenses by campaign name, merging same-name campaigns and omitting those with no expenses."""
    costs = booked_expenses(db).groupBy("campaign_id").agg(F.sum("amount").alias("sum"))
    with_names = costs.join(db.names_by("campaign_id", "campaign_name"), "campaign_id")
    return with_names.groupBy("campaign_name").agg(
        sum_or_null("sum").alias("total_cost")
    )


def office_overhead(db: Database) -> DataFrame:
    """Return rent, headcount, payroll and expenses per office. Employees count in full at each of their offices."""
    expenses = booked_expenses(db)
    employee_costs = (
        expenses.dropna(subset="employee_id")
        .groupBy("employee_id")
        .agg(F.sum("amount").alias("own_costs"))
    )
    employees = db.employees.select("employee_id", "salary").join(
        employee_costs, "employee_id", "left"
    )
    staff = db.pairs_with("works_at", employees, "employee_id")
    office_totals = (
        union_by_name(
            [staff, expenses.dropna(subset="location").select("location", "amount")]
        )
        .groupBy("location")
        .agg(
            F.count("employee_id").alias("staff"),
            *(F.sum(name).alias(name) for name in ("salary", "amount", "own_costs")),
        )
    )
    return db.offices.join(office_totals, "location", "left").select(
        "location",
        "rent",
        F.coalesce("staff", F.lit(0)).alias("staff_count"),
        or_zero("salary").alias("payroll"),
        or_zero("amount").alias("office_expenses"),
        or_zero("own_costs").alias("staff_expenses"),
    )


def allocate_overhead(db: Database) -> DataFrame:
    """Allocate each year's non-campaign expenses to campaigns in proportion to their income.

    Uses the largest remainder method: shares are rounded down to the cent, and leftover cents go to the
    largest remainders, with ties broken by lowest campaign id. All arithmetic is in whole cents, so each
    year's shares sum exactly to its overhead.
    """
    income = materialize(
        db.funds.dropna(subset="deposit_date")
        .groupBy(F.year("deposit_date").alias("ledger_year"), "campaign_id")
        .agg(total("amount").alias("inflow"))
        .where(F.col("inflow") > 0)
        .join(db.ids("campaign_id"), "campaign_id")
    )
    overhead = booked_expenses(db).where(F.col("campaign_id").isNull())
    annual_totals = materialize(
        union_by_name(
            [
                income,
                overhead.select(F.year("expense_date").alias("ledger_year"), "amount"),
            ]
        )
        .groupBy("ledger_year")
        .agg(
            _cents(total("amount")).alias("overhead"),
            _cents(total("inflow")).alias("income"),
        )
    )

    # Both broadcast tables are small, with one row per calendar year.
    numerator = F.col("overhead") * _cents(F.col("inflow"))
    shares = (
        income.join(F.broadcast(annual_totals), "ledger_year")
        .withColumn("remainder", F.pmod(numerator, "income"))
        .withColumn(
            "cents",
            ((numerator - F.col("remainder")) / F.col("income")).cast(_CENTS_TYPE),
        )
    )
    unallocated = shares.groupBy("ledger_year").agg(
        (F.sum("remainder") / F.max("income")).cast("long").alias("spare_cents")
    )
    ranked = with_group_position(
        shares, ["ledger_year"], [F.desc("remainder"), "campaign_id"], "place"
    )
    allocated_cents = F.col("cents") + (F.col("place") < F.col("spare_cents")).cast(
        "int"
    )
    return ranked.join(F.broadcast(unallocated), "ledger_year").select(
        "ledger_year",
        "campaign_id",
        "inflow",
        (allocated_cents / 100).cast(TOTAL).alias("overhead_share"),
    )


def _cents(amount: Column) -> Column:
    return (amount * 100).cast(_CENTS_TYPE)


def run_expense_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return expense totals by type, formatted for display."""
    return expense_breakdown(open_database(spark, data_dir))


def run_expenses_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return expense totals by type, largest first."""
    return expenses_by_type(open_database(spark, data_dir))


def run_campaign_total_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total booked expenses by campaign name."""
    return campaign_total_cost(open_database(spark, data_dir))


def run_office_overhead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-campaign costs per office."""
    return office_overhead(open_database(spark, data_dir))


def run_allocate_overhead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each year's overhead to campaigns in proportion to income, exact to the cent."""
    return allocate_overhead(open_database(spark, data_dir))
