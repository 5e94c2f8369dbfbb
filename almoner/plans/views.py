"""Registry and SQL views for the twelve standard reports, keyed by the short names staff use."""

import re
from collections.abc import Collection
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.database import Database
from almoner.functions.logic import choose_by
from almoner.functions.text import upper
from almoner.plans.campaigns import events, managers, overview
from almoner.plans.donors import rankings
from almoner.plans.donors import records as donor_records
from almoner.plans.facts import distinct_request_values
from almoner.plans.finance import costs
from almoner.plans.volunteers import records as volunteer_records
from almoner.session import map_concurrently
from almoner.sources.sizes import lazy_plans
from almoner.sources.warehouse import Update, open_database, open_output, read_requests

STANDARD_REPORTS = {
    "Q1": events.fundraised_per_campaign,
    "Q2": overview.above_average_campaigns,
    "Q3": donor_records.donor_members,
    "Q4": managers.managed_events,
    "Q5": rankings.top_donors,
    "Q6": volunteer_records.volunteers_per_campaign,
    "Q7": events.fundraiser_events,
    "Q8": costs.expenses_by_type,
    "Q9": overview.campaign_durations,
    "Q10": volunteer_records.volunteer_leaderboard,
    "Q11": donor_records.multi_campaign_donors,
    "Q12": costs.campaign_total_cost,
}


def get_standard_report(db: Database, name: str) -> DataFrame:
    """Return a standard report by its case-insensitive short name."""
    if name.upper() not in STANDARD_REPORTS:
        raise ValueError(
            f"unknown report {name!r}; choose one of {', '.join(STANDARD_REPORTS)}"
        )
    return STANDARD_REPORTS[name.upper()](db)


def register_report_views(db: Database, prepared: Collection[str] = ()) -> None:
    """Register each standard report as a temporary view under its short name.

    Views are lazy by default, so registering them triggers no Spark jobs. Reports listed in ``prepared``
    are about to be queried, so their plans are built with hot key detection.
    """

    def register_view(name: str) -> None:
        with nullcontext() if name in prepared else lazy_plans():
            get_standard_report(db, name).createOrReplaceTempView(name)

    map_concurrently(db.spark, register_view, STANDARD_REPORTS)


def run_serve_report_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each standard report named in run_report requests once, and reject unknown names.

    User input is only compared with known report names and is never interpolated into a query.
    """
    warehouse = open_output(spark, data_dir, output_dir)
    db = open_database(spark, data_dir)
    register_report_views(db)
    requested_name = upper("lookup_key")
    requests = distinct_request_values(
        read_requests(spark, data_dir), "run_report", "request_id", "lookup_key"
    ).select(
        "request_id",
        F.when(requested_name.isin(list(STANDARD_REPORTS)), requested_name).alias(
            "report"
        ),
    )

    report_names = requests.agg(F.collect_set("report")).first()[0]
    written_tables = map_concurrently(
        spark,
        lambda name: warehouse.write(name, get_standard_report(db, name)),
        report_names,
    )
    warehouse.publish(Update(replace=written_tables))

    row_counts = map_concurrently(
        spark, lambda name: warehouse.table(name).count(), report_names
    )
    report = F.col("report")
    row_count = choose_by(
        "report", {name: F.lit(count) for name, count in row_counts.items()}
    )
    status = F.when(report.isNull(), "unknown_report").otherwise("served")
    return requests.select(
        "request_id",
        status.alias("status"),
        report,
        row_count.cast("long").alias("row_count"),
    )


def run_sql(spark: SparkSession, data_dir: str, query: str) -> DataFrame:
    """Run a Spark SQL query over the tables and the standard reports Q1 to Q12."""
    db = open_database(spark, data_dir)
    db.register_views()
    register_report_views(db, prepared=re.findall(r"\bQ\d+\b", query.upper()))
    return spark.sql(query)
