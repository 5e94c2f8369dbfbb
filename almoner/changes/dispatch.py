"""Partition the request log into one batch per request kind."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.model.requests import FIELDS_BY_KIND, REQUESTS
from almoner.sources.warehouse import Update, open_output, read_requests

INVALID_ROUTE = "invalid_choice"


def route_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests, adding a ``copies`` count and a ``route``: the kind, or ``INVALID_ROUTE`` if unknown."""
    kind = F.col("kind")
    route = F.when(kind.isin(*FIELDS_BY_KIND), kind).otherwise(INVALID_ROUTE)
    return (
        requests.groupBy(REQUESTS.columns)
        .agg(F.count("*").alias("copies"))
        .withColumn("route", route)
    )


def summarise_routes(routed: DataFrame) -> DataFrame:
    """Return the row count, distinct request count and submission time range for each route."""
    return routed.groupBy("route").agg(
        F.sum("copies").alias("rows_received"),
        F.count("*").alias("request_count"),
        F.min("submitted_at").alias("first_submitted"),
        F.max("submitted_at").alias("last_submitted"),
    )


def run_dispatch_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a <kind>_batch table for each request kind, and quarantine requests of unknown kinds.

    A rerun overwrites every batch table, including those with no matching requests.
    """
    warehouse = open_output(spark, data_dir, output_dir)
    routed = route_requests(read_requests(spark, data_dir))
    written_batches = warehouse.write(
        "batches", routed.withColumn("batch", F.col("route")), folder_per="batch"
    )
    route_by_table = {f"{kind}_batch": kind for kind in FIELDS_BY_KIND} | {
        "quarantined_choices": INVALID_ROUTE
    }
    warehouse.publish(
        Update(
            replace={
                name: written_batches.only(route).narrowed(REQUESTS.columns)
                for name, route in route_by_table.items()
            }
        )
    )
    return summarise_routes(warehouse.read(written_batches))
