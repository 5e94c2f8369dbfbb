"""Streaming deposit aggregations. Spark's state store holds the sums, and each batch emits only the updated ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.functions.money import total
from almoner.functions.text import normalise_text
from almoner.functions.times import day_of
from almoner.operators.frames import union_by_name
from almoner.plans.finance.balances import fund_outflows, with_net_balance
from almoner.sources.scratch import materialize, scratch_scope
from almoner.sources.warehouse import Update, Upsert, open_output, open_source_stream
from almoner.streaming.runner import process_stream

FUND_BALANCE_TABLE = "live_fund_balance"
DAILY_GIVING_TABLE = "daily_giving"
WEEKLY_GIVING_TABLE = "weekly_giving"


def recompute_affected_windows(
    stored_days: DataFrame, changed_days: DataFrame
) -> DataFrame:
    """Recompute the totals of the seven-day sliding windows that contain a changed day."""
    all_days = union_by_name(
        [
            stored_days.withColumn("changed", F.lit(False)),
            changed_days.withColumn("changed", F.lit(True)),
        ]
    )
    latest_totals = all_days.groupBy("day", "payment_method").agg(
        F.max_by("deposit_count", "changed").alias("deposit_count"),
        F.max_by("total", "changed").alias("total"),
        F.some("changed").alias("changed"),
    )
    window_totals = (
        latest_totals.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy(F.date_sub("day", "age").alias("window_start"), "payment_method")
        .agg(
            F.sum("deposit_count").alias("deposit_count"),
            total("total").alias("total"),
            F.some("changed").alias("changed"),
        )
    )
    return window_totals.where("changed").drop("changed")


def run_stream_fund_balance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_every: str | None = None,
) -> DataFrame:
    """Update the fund report as deposits arrive. Expenses are aggregated once, when the job starts."""
    warehouse = open_output(spark, data_dir, output_dir)
    inflows = (
        open_source_stream(warehouse, data_dir, "funds", files_per_batch)
        .groupBy("campaign_id")
        .agg(
            F.count("*").alias("deposit_count"),
            total("amount").alias("inflow"),
            F.max("deposit_date").alias("last_deposit"),
        )
    )

    def build_update(changed_inflows: DataFrame) -> Update:
        balances = with_net_balance(changed_inflows, outflows).select(
            "campaign_id",
            "deposit_count",
            "inflow",
            "outflow",
            "net_balance",
            "last_deposit",
        )
        return Update(upsert={FUND_BALANCE_TABLE: Upsert(balances, ["campaign_id"])})

    with scratch_scope(spark):
        outflows = materialize(fund_outflows(warehouse.database))
        process_stream(warehouse, FUND_BALANCE_TABLE, inflows, build_update, poll_every)
    return warehouse.table(FUND_BALANCE_TABLE)


def run_stream_weekly_giving(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_every: str | None = None,
) -> DataFrame:
    """Maintain giving totals per payment method over seven-day windows that slide by one day.

    Deposits are aggregated by day only. The seven windows that cover each day are rolled up from the daily totals.
    """
    warehouse = open_output(spark, data_dir, output_dir)
    daily_totals = (
        open_source_stream(warehouse, data_dir, "funds", files_per_batch)
        .dropna(subset="deposit_date")
        .groupBy(
            day_of("deposit_date").alias("day"),
            normalise_text("payment_method").alias("payment_method"),
        )
        .agg(F.count("*").alias("deposit_count"), total("amount").alias("total"))
    )

    def build_update(batch_df: DataFrame) -> Update:
        changed_days = materialize(batch_df, spark)
        weekly_totals = recompute_affected_windows(
            warehouse.table(DAILY_GIVING_TABLE, like=changed_days), changed_days
        )
        return Update(
            upsert={
                DAILY_GIVING_TABLE: Upsert(changed_days, ["day", "payment_method"]),
                WEEKLY_GIVING_TABLE: Upsert(
                    weekly_totals, ["window_start", "payment_method"]
                ),
            }
        )

    process_stream(
        warehouse, WEEKLY_GIVING_TABLE, daily_totals, build_update, poll_every
    )
    return warehouse.table(WEEKLY_GIVING_TABLE)
