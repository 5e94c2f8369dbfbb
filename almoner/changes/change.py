"""The ``Change`` result type and helpers for publishing it with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.database import Database
from almoner.model.tables import TABLES
from almoner.operators.frames import conform_to_schema, union_by_name
from almoner.operators.skew import lookup_join
from almoner.sources.scratch import materialize_if_large, scratch_scope
from almoner.sources.warehouse import Update, Warehouse, open_output, read_requests

# Any other status is a rejection reason.
SUCCESS_STATUSES = (
    "accepted",
    "deleted",
    "inserted",
    "updated",
    "superseded",
    "read_only",
)

QUARANTINE_TABLE = "quarantined_requests"
OUTCOMES_SUFFIX = "_outcomes"
DELIVERED_ROWS = "delivered_rows"


def is_successful() -> Column:
    return F.col("status").isin(*SUCCESS_STATUSES)


class RefusedInput(ValueError):
    """Raised in strict mode for input that would otherwise be quarantined. Nothing is published."""


@dataclass(frozen=True)
class Change:
    """An operation's result: ``outcomes`` holds each request's ``status`` and ``update`` holds the table changes."""

    outcomes: DataFrame
    update: Update

    @property
    def refusals(self) -> DataFrame:
        rejected = self.outcomes.where(~is_successful())
        return rejected.select("request_id", F.col("status").alias("reason"))

    def applied_to(self, db: Database) -> Database:
        """Return the database with this change applied, without publishing anything."""
        db = db.with_tables(self.update.replace, self.update.issued_ids)
        appends = {
            name: df for name, df in self.update.append.items() if name in TABLES
        }
        for name, upsert in self.update.upsert.items():
            db = db.with_tables(
                {name: db[name].join(upsert.rows, list(upsert.key), "left_anti")}
            )
            appends[name] = upsert.rows
        return db.with_tables(
            {
                name: union_by_name(
                    [db[name], conform_to_schema(df, TABLES[name].schema)]
                )
                for name, df in appends.items()
            }
        )


Operation = Callable[[Database, DataFrame], Change]


def exclude_processed(requests: DataFrame, processed: DataFrame) -> DataFrame:
    """Return the requests whose id is not in ``processed``. Files outside the batch's id range are skipped."""
    min_id, max_id = requests.agg(F.min("request_id"), F.max("request_id")).first()
    ids_in_range = processed.select("request_id").where(
        F.col("request_id").between(min_id, max_id)
    )
    return lookup_join(requests, ids_in_range, "request_id", "left_anti")


def get_processed_ids(warehouse: Warehouse) -> DataFrame | None:
    """Return the request ids accepted or rejected by any job in this warehouse, or None if no job has run."""
    outcomes_tables = [
        name for name in warehouse.version.tables if name.endswith(OUTCOMES_SUFFIX)
    ]
    return (
        union_by_name(
            warehouse.table(name).select("request_id") for name in outcomes_tables
        )
        if outcomes_tables
        else None
    )


def get_pending_requests(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Return the requests that no job has accepted or rejected in this warehouse yet."""
    processed_ids = get_processed_ids(warehouse)
    return (
        requests
        if processed_ids is None
        else exclude_processed(requests, processed_ids)
    )


def read_previous_outcomes(warehouse: Warehouse, job_name: str) -> DataFrame | None:
    """Return the outcomes of the job's previous runs, or None if it has never run."""
    return (
        warehouse.table(job_name + OUTCOMES_SUFFIX)
        if job_name + OUTCOMES_SUFFIX in warehouse
        else None
    )


def get_quarantined_requests(requests: DataFrame, change: Change) -> DataFrame:
    """Return the deduplicated raw rows of the rejected requests, with the rejection reason."""
    return lookup_join(
        requests, materialize_if_large(change.refusals), "request_id"
    ).distinct()


def build_update_with_outcomes(
    change: Change, requests: DataFrame, outcomes_table: str
) -> Update:
    """Combine the table changes, outcomes and quarantined requests into one update to publish atomically."""
    update = change.update
    if (update.replace or update.upsert) and change.outcomes.where(
        is_successful()
    ).isEmpty():
        update = Update(progress=update.progress)
    return update | Update(
        append={
            outcomes_table: change.outcomes,
            QUARANTINE_TABLE: get_quarantined_requests(requests, change),
        }
    )


def apply_requests(
    warehouse: Warehouse,
    requests: DataFrame,
    job_name: str,
    operation: Operation,
    strict: bool = False,
) -> DataFrame:
    """Apply pending requests to the warehouse and return the job's outcomes across all runs.

    Outcomes are published in the same version as the rows they produced, so the job is idempotent: a rerun, or
    a restart after any interruption, never applies a request twice. With ``strict``, any rejection fails the batch.
    """
    outcomes_table = job_name + OUTCOMES_SUFFIX
    with scratch_scope(warehouse.spark):
        change = operation(
            warehouse.database, get_pending_requests(warehouse, requests)
        )
        if strict and (
            first_rejection := change.refusals.orderBy("request_id").first()
        ):
            raise RefusedInput(
                f"request {first_rejection.request_id} was refused: {first_rejection.reason}"
            )
        if outcomes_table not in warehouse or not change.outcomes.isEmpty():
            warehouse.publish(
                build_update_with_outcomes(change, requests, outcomes_table)
            )
    return warehouse.table(outcomes_table)


def apply_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    operation: Operation,
    strict: bool = False,
) -> DataFrame:
    """Apply the request log in ``data_dir`` to the warehouse in ``output_dir``, as a job named after the operation."""
    warehouse = open_output(spark, data_dir, output_dir)
    return apply_requests(
        warehouse, read_requests(spark, data_dir), operation.__name__, operation, strict
    )
