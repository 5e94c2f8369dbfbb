"""Incrementally refresh the campaign balance table from requests, without re-aggregating all deposits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.changes.change import (
    Change,
    get_processed_ids,
    exclude_processed,
    get_quarantined_requests,
)
from almoner.changes.entries import validate_donations, validate_campaign_entries
from almoner.changes.judging import accepted, assign_status, missing, get_typed_requests
from almoner.database import Database
from almoner.functions.money import difference, or_zero, total
from almoner.operators.frames import union_by_name
from almoner.plans.facts import cash_movements, aggregate_cash_flows
from almoner.sources.scratch import materialize, scratch_scope
from almoner.sources.warehouse import Update, Upsert, open_output, read_requests

BALANCES_TABLE = "campaign_balances"
MERGED_REQUESTS_TABLE = "campaign_balance_requests"
QUARANTINED_REQUESTS_TABLE = "quarantined_balance_requests"


def compute_opening_balances(db: Database) -> DataFrame:
    """Compute each existing campaign's inflow, outflow and balance before any requests are merged."""
    cash_flows = db.ids("campaign_id").join(
        aggregate_cash_flows(cash_movements(db), "campaign_id"), "campaign_id", "left"
    )
    net_balance = difference("inflow", "outflow")
    return cash_flows.withColumns(
        {"inflow": or_zero("inflow"), "outflow": or_zero("outflow")}
    ).select(
        "campaign_id",
        net_balance.alias("opening_balance"),
        "inflow",
        "outflow",
        net_balance.alias("net_balance"),
    )


def merge_into_balances(
    db: Database, requests: DataFrame, balances: DataFrame
) -> Change:
    """Merge donations and expenses into the balances and remove deleted campaigns. Only changed rows are upserted."""
    db = db.with_tables({"campaigns": balances.select("campaign_id")})
    deletions = db.flag_stored(
        get_typed_requests(requests, "delete_campaign"), "campaign_id"
    )
    validated_dfs = [
        validate_donations(db, requests),
        validate_campaign_entries(db, requests, "add_expense"),
        assign_status(deletions, not_found=missing("campaign_id")),
    ]
    outcomes = materialize(
        union_by_name(validated_dfs).select(
            "request_id", "kind", "status", "campaign_id", "amount"
        )
    )

    kind, amount = F.col("kind"), F.col("amount")
    deltas = (
        accepted(outcomes)
        .groupBy("campaign_id")
        .agg(
            total(F.when(kind == "add_donation", amount)).alias("donated"),
            total(F.when(kind == "add_expense", amount)).alias("spent"),
            F.some(kind == "delete_campaign").alias("deleted"),
        )
    )
    updated_balances = (
        balances.join(deltas.where(~F.col("deleted")), "campaign_id")
        .withColumn("inflow", or_zero(F.col("inflow") + F.col("donated")))
        .withColumn("outflow", or_zero(F.col("outflow") + F.col("spent")))
        .withColumn("net_balance", difference("inflow", "outflow"))
        .select(balances.columns)
    )
    return Change(
        outcomes,
        Update(
            upsert={
                BALANCES_TABLE: Upsert(
                    updated_balances, ["campaign_id"], deltas.where("deleted")
                )
            }
        ),
    )


def run_refresh_fund_balance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge new donations, expenses and campaign deletions into the persisted balance table.

    The first run initializes the table from the current database, and only campaigns that exist at that point
    are covered. Merged request ids are tracked separately, so each request is counted exactly once, whether or
    not another job applies it to the underlying deposit and expense tables.
    """
    warehouse = open_output(spark, data_dir, output_dir)
    requests = read_requests(spark, data_dir)
    db = warehouse.database
    if BALANCES_TABLE not in warehouse:
        processed_ids = get_processed_ids(warehouse)
        already_merged = (
            {} if processed_ids is None else {MERGED_REQUESTS_TABLE: processed_ids}
        )
        warehouse.publish(
            Update(
                replace={BALANCES_TABLE: compute_opening_balances(db), **already_merged}
            )
        )
    with scratch_scope(spark):
        pending_requests = (
            exclude_processed(requests, warehouse.table(MERGED_REQUESTS_TABLE))
            if MERGED_REQUESTS_TABLE in warehouse
            else requests
        )
        change = merge_into_balances(
            db, pending_requests, warehouse.table(BALANCES_TABLE)
        )
        audit_tables = {
            MERGED_REQUESTS_TABLE: change.outcomes.select("request_id"),
            QUARANTINED_REQUESTS_TABLE: get_quarantined_requests(requests, change),
        }
        warehouse.publish(Update(upsert=change.update.upsert, append=audit_tables))
    return warehouse.table(BALANCES_TABLE)
