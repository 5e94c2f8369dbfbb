"""Annual donor statements, partitioned by year so that a single year can be regenerated."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.database import Database
from almoner.functions.money import difference, total
from almoner.functions.times import timestamp_literal
from almoner.sources.warehouse import Update, open_database, open_output

STATEMENTS_TABLE = "donor_annual_statements"


def donor_annual_statements(db: Database, year: int | None = None) -> DataFrame:
    """Summarise donations and refunds per donor and calendar year, optionally filtered to ``year``."""
    deposits = db.funds.dropna(subset=["donor_id", "deposit_date", "amount"])
    if year is not None:
        year_start = timestamp_literal(datetime.min.replace(year=year))
        year_end = timestamp_literal(datetime.max.replace(year=year))
        deposits = deposits.where(F.col("deposit_date").between(year_start, year_end))
    amount = F.col("amount")
    annual_totals = deposits.groupBy(
        "donor_id", F.year("deposit_date").alias("statement_year")
    ).agg(
        F.count("*").alias("deposit_count"),
        F.count_distinct("campaign_id").alias("campaign_count"),
        total(F.when(amount > 0, amount)).alias("total_given"),
        total(F.when(amount < 0, -amount)).alias("total_returned"),
        F.min("deposit_date").alias("first_deposit"),
        F.max("deposit_date").alias("last_deposit"),
    )
    return annual_totals.join(db.names_by("donor_id"), "donor_id").select(
        "donor_id",
        "statement_year",
        "name",
        "deposit_count",
        "campaign_count",
        "total_given",
        "total_returned",
        difference("total_given", "total_returned").alias("net_given"),
        "first_deposit",
        "last_deposit",
    )


def run_donor_annual_statements(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int | None = None,
) -> DataFrame:
    """Publish donor statements partitioned by year. If a year is given, overwrite only that partition."""
    warehouse = open_output(spark, data_dir, output_dir)
    statements = donor_annual_statements(open_database(spark, data_dir), year)
    new_partitions = warehouse.write(
        STATEMENTS_TABLE,
        statements.withColumn("year", F.col("statement_year")),
        folder_per="year",
    )
    if year is None or STATEMENTS_TABLE not in warehouse:
        warehouse.publish(Update(replace={STATEMENTS_TABLE: new_partitions}))
    else:
        retained_partitions = warehouse.version.tables[STATEMENTS_TABLE].without(year)
        warehouse.publish(
            Update(
                replace={STATEMENTS_TABLE: retained_partitions},
                append={STATEMENTS_TABLE: new_partitions},
            )
        )
    return warehouse.table(STATEMENTS_TABLE)
