"""Validate tables against their key and check constraints. Each check returns no rows for valid data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.database import Database
from almoner.functions.logic import any_of, choose_by, first_matching_name
from almoner.model.tables import ENTITY_BY_KEY, TABLES, get_child_tables
from almoner.operators.frames import union_by_name
from almoner.operators.skew import lookup_join
from almoner.quality import rules
from almoner.sources.warehouse import open_database


def check_primary_keys(db: Database) -> DataFrame:
    """Return the primary keys that contain a null or are duplicated, as strings, with their row counts."""
    findings = []
    for tables, df in db.scans(
        [TABLES[name] for name in db.names if TABLES[name].key]
    ).items():
        key_columns = sorted({column for table in tables for column in table.key})
        key_strings = {
            table.name: F.array(*(F.col(column).cast("string") for column in table.key))
            for table in tables
        }
        has_null = {
            table.name: any_of(F.isnull(column) for column in table.key)
            for table in tables
        }
        rule = first_matching_name(
            {
                "null_key": choose_by("table_name", has_null),
                "repeated_key": F.col("count") > 1,
            }
        )
        violations = (
            df.groupBy("table_name", *key_columns)
            .count()
            .withColumn("rule", rule)
            .dropna(subset="rule")
        )
        findings.append(
            violations.select(
                "table_name",
                choose_by("table_name", key_strings).alias("key"),
                "rule",
                "count",
            )
        )
    key_1 = F.get("key", 0).alias("key_1")
    key_2 = F.get("key", 1).alias("key_2")
    return union_by_name(findings).select(
        "table_name", key_1, key_2, "rule", F.col("count").alias("row_count")
    )


def check_foreign_keys(db: Database) -> DataFrame:
    """Return the non-null foreign key values that have no parent row, as strings, with their row counts.

    Values are aggregated first, so only distinct values are cast to string and anti-joined to the parent keys.
    """
    key_counts = []
    for tables, df in db.scans(
        [table for table in TABLES.values() if table.foreign_keys]
    ).items():
        keys = sorted({key for table in tables for key in table.foreign_keys})
        counts = df.groupingSets(
            [["table_name", key] for key in keys], "table_name", *keys
        ).count()
        key_strings = counts.withColumns(
            {key: F.col(key).cast("string") for key in keys}
        )
        key_counts.append(
            key_strings.unpivot(
                ["table_name", "count"], keys, "column_name", "missing_key"
            ).dropna()
        )
    parent_keys = union_by_name(
        db.ids(key).select(
            F.lit(key).alias("column_name"),
            F.col(key).cast("string").alias("missing_key"),
        )
        for key in ENTITY_BY_KEY
        if get_child_tables(key)
    )
    orphans = union_by_name(key_counts).join(
        parent_keys, parent_keys.columns, "left_anti"
    )
    return orphans.select(
        "table_name", *parent_keys.columns, F.col("count").alias("row_count")
    )


def check_text_lengths(db: Database) -> DataFrame:
    """Return the entity string fields that exceed their maximum length, with the record key as a string."""
    findings = []
    for key, table in ENTITY_BY_KEY.items():
        length_structs = [
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.length(field.name).alias("length"),
                F.lit(field.max_length).alias("max_length"),
            )
            for field in table.fields
            if field.max_length
        ]
        if length_structs:
            id_columns = F.lit(table.name).alias("table_name"), F.col(key).cast(
                "string"
            ).alias("record_key")
            findings.append(
                db[table.name].select(*id_columns, F.inline(F.array(*length_structs)))
            )
    return union_by_name(findings).where(F.col("length") > F.col("max_length"))


def check_donor_tiers(db: Database) -> DataFrame:
    """Return the donors whose non-null tier does not exactly match one of the four allowed values."""
    return db.donors.where(rules.invalid_donor_tier()).select("donor_id", "tier")


def check_office_phones(db: Database) -> DataFrame:
    """Return the offices whose non-null phone does not match ``XXX-XXX-XXXX``, where X is any character."""
    return db.offices.where(rules.malformed_phone()).select("location", "office_phone")


def check_expense_owner(db: Database) -> DataFrame:
    """Return the ``incurs`` rows that do not reference exactly one owner: an office, a campaign or an employee."""
    return db.incurs.where(rules.not_one_owner()).withColumn(
        "owner_count", rules.owner_count()
    )


def check_post_authors(db: Database) -> DataFrame:
    """Return the author-post pairs whose non-null author is not an employee."""
    author_posts = db.posts.dropna(subset="employee_id").groupBy(
        "employee_id", "post_id"
    )
    return lookup_join(
        author_posts.agg(F.count("*").alias("row_count")),
        db.ids("employee_id"),
        "employee_id",
        "left_anti",
    )


def run_check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every primary key for nulls and duplicates."""
    return check_primary_keys(open_database(spark, data_dir))


def run_check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every foreign key for values without a parent row."""
    return check_foreign_keys(open_database(spark, data_dir))


def run_check_text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored strings that exceed their declared maximum length."""
    return check_text_lengths(open_database(spark, data_dir))


def run_check_donor_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find donors with an invalid tier."""
    return check_donor_tiers(open_database(spark, data_dir))


def run_check_office_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offices with a malformed phone number."""
    return check_office_phones(open_database(spark, data_dir))


def run_check_expense_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find expenses booked to no owner or to multiple owners."""
    return check_expense_owner(open_database(spark, data_dir))


def run_check_post_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find website posts whose author is not an employee."""
    return check_post_authors(open_database(spark, data_dir))
