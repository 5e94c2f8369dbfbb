"""Deposit alerts that late-arriving data can update or retract.

Each job keeps a history table with at most one row per day for each campaign or donor. A batch is aggregated to
the same grain and merged with the history for its keys only. The history is sorted by key,
so a small batch reads only a few Parquet pages.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almoner.functions.logic import is_true
from almoner.functions.money import difference, or_zero, total
from almoner.functions.times import day_of, hours_interval
from almoner.operators.frames import union_by_name
from almoner.operators.skew import filter_by_batch_keys, aggregate_high_cardinality
from almoner.plans.facts import daily_deposits
from almoner.sources.scratch import materialize
from almoner.sources.sizes import repartition_by_input_size
from almoner.sources.warehouse import (
    Update,
    Upsert,
    Warehouse,
    open_output,
    open_source_stream,
)
from almoner.streaming.runner import process_stream

CAMPAIGN_DAILY_DEPOSITS_TABLE = "campaign_daily_deposits"
COST_COVERED_ALERTS_TABLE = "cost_covered_alerts"
GIVING_SESSIONS_TABLE = "giving_spells"
GIVING_BURSTS_TABLE = "giving_bursts"

# Maximum gap between deposits in a session. It exceeds one day, so same-day deposits always share a session.
BURST_GAP_HOURS = 36
BURST_MIN_DEPOSITS = 3


def find_break_even_day(daily_totals: DataFrame, costs: DataFrame) -> DataFrame:
    """Return the first day on which each campaign's end-of-day running total reaches its ``cost``."""
    running_total = or_zero(
        F.sum("total").over(Window.partitionBy("campaign_id").orderBy("day"))
    )
    covered_days = (
        daily_totals.withColumn("raised", running_total)
        .join(costs, "campaign_id")
        .where(F.col("raised") >= F.col("cost"))
    )
    return covered_days.groupBy("campaign_id", "cost").agg(
        F.min("day").alias("covered_on"),
        F.min_by("raised", "day").alias("raised_by_then"),
    )


def build_daily_sessions(deposits: DataFrame) -> DataFrame:
    """Aggregate deposits into one session per donor and day.

    Large inputs are partitioned by donor, with partitions sized for the subsequent session merge.
    """
    deposit_sessions = deposits.dropna(subset=["donor_id", "deposit_date"]).select(
        "donor_id",
        F.col("deposit_date").alias("burst_start"),
        F.col("deposit_date").alias("burst_end"),
        F.lit(1).alias("deposit_count"),
        F.col("amount").alias("total"),
    )
    return aggregate_high_cardinality(
        deposit_sessions,
        "donor_id",
        lambda df: _aggregate_sessions(df.withColumn("spell", day_of("burst_start"))),
        weight=2,
    )


def merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge each donor's sessions that overlap or are at most ``BURST_GAP_HOURS`` apart (gaps and islands).

    The last row before each gap represents the merged session, whose totals are the change in the running sums since
    the previous gap. This needs one sort, no group-by, and no shuffle if the input is already partitioned by donor.
    """
    donor_window = Window.partitionBy("donor_id").orderBy("burst_start", "burst_end")
    cumulative_window = donor_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = sessions.withColumns(
        {
            "first_start": F.first("burst_start").over(cumulative_window),
            "next_start": F.lead("burst_start").over(donor_window),
            "reached": F.max("burst_end").over(cumulative_window),
            "count_so_far": F.sum("deposit_count").over(cumulative_window),
            "total_so_far": F.sum("total").over(cumulative_window),
        }
    )
    session_continues = is_true(
        F.col("next_start") - F.col("reached") <= hours_interval(BURST_GAP_HOURS)
    )
    session_ends = running_totals.where(~session_continues).withColumns(
        {
            "start": F.coalesce(F.lag("next_start").over(donor_window), "first_start"),
            "count_before": F.lag("count_so_far", default=0).over(donor_window),
            "total_before": F.lag("total_so_far", default=0).over(donor_window),
        }
    )
    return session_ends.select(
        "donor_id",
        F.col("start").alias("burst_start"),
        F.col("reached").alias("burst_end"),
        (F.col("count_so_far") - F.col("count_before")).alias("deposit_count"),
        or_zero(difference("total_so_far", "total_before")).alias("total"),
    )


def _aggregate_sessions(sessions: DataFrame) -> DataFrame:
    """Aggregate to one row per donor and session key (``spell``)."""
    return (
        sessions.groupBy("donor_id", "spell")
        .agg(
            F.min("burst_start").alias("burst_start"),
            F.max("burst_end").alias("burst_end"),
            F.sum("deposit_count").alias("deposit_count"),
            total("total").alias("total"),
        )
        .drop("spell")
    )


def _read_history_for_keys(
    warehouse: Warehouse, table: str, batch_df: DataFrame, key: str
) -> DataFrame:
    return (
        filter_by_batch_keys(warehouse.table(table), batch_df, key)
        if table in warehouse
        else batch_df.limit(0)
    )


def run_stream_cost_covered_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_every: str | None = None,
) -> DataFrame:
    """Emit an alert for the day on which each campaign's deposits first cover its stated cost."""
    warehouse = open_output(spark, data_dir, output_dir)
    costs = warehouse.database.campaigns.where(F.col("cost") > 0).select(
        "campaign_id", "cost"
    )

    def build_update(deposits: DataFrame) -> Update:
        batch_totals = materialize(
            daily_deposits(deposits).dropna(subset="day").drop("deposit_count"), spark
        )
        history = _read_history_for_keys(
            warehouse, CAMPAIGN_DAILY_DEPOSITS_TABLE, batch_totals, "campaign_id"
        )
        daily_totals = materialize(
            union_by_name([history, batch_totals.withColumn("changed", F.lit(True))])
            .groupBy("campaign_id", "day")
            .agg(total("total").alias("total"), F.some("changed").alias("changed"))
        )
        # Delete the existing alert for every campaign in the batch, and insert a new one if its cost is still covered.
        alerts_upsert = Upsert(
            find_break_even_day(daily_totals, costs),
            ["campaign_id"],
            batch_totals.select("campaign_id").distinct(),
        )
        daily_upsert = Upsert(
            daily_totals.where("changed").drop("changed"), ["campaign_id", "day"]
        )
        return Update(
            upsert={
                CAMPAIGN_DAILY_DEPOSITS_TABLE: daily_upsert,
                COST_COVERED_ALERTS_TABLE: alerts_upsert,
            }
        )

    process_stream(
        warehouse,
        COST_COVERED_ALERTS_TABLE,
        open_source_stream(warehouse, data_dir, "funds", files_per_batch),
        build_update,
        poll_every,
    )
    return warehouse.table(COST_COVERED_ALERTS_TABLE)


def run_stream_giving_bursts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_every: str | None = None,
) -> DataFrame:
    """Flag donors who make several deposits in quick succession, for review as entry errors or card abuse."""
    warehouse = open_output(spark, data_dir, output_dir)

    def build_update(deposits: DataFrame) -> Update:
        sessions = build_daily_sessions(deposits)
        if GIVING_SESSIONS_TABLE in warehouse:
            # Materialize because the history lookup reuses these rows. Without history, they are merged directly.
            batch_sessions = materialize(sessions, spark)
            sessions = repartition_by_input_size(
                union_by_name(
                    [
                        _read_history_for_keys(
                            warehouse, GIVING_SESSIONS_TABLE, batch_sessions, "donor_id"
                        ),
                        batch_sessions,
                    ]
                ),
                "donor_id",
            )
        staged_sessions = warehouse.write_upsert(
            GIVING_SESSIONS_TABLE, Upsert(merge_sessions(sessions), ["donor_id"])
        )
        # No deletes are needed: sessions only grow, so a donor who had a burst still has one to replace the old rows.
        bursts = warehouse.read(staged_sessions).where(
            F.col("deposit_count") >= BURST_MIN_DEPOSITS
        )
        return Update(
            upsert={
                GIVING_SESSIONS_TABLE: staged_sessions,
                GIVING_BURSTS_TABLE: Upsert(bursts, ["donor_id"]),
            }
        )

    process_stream(
        warehouse,
        GIVING_BURSTS_TABLE,
        open_source_stream(warehouse, data_dir, "funds", files_per_batch),
        build_update,
        poll_every,
    )
    return warehouse.table(GIVING_BURSTS_TABLE)
