"""Bulk loading of tables, validated against the declared constraints.

Parent tables are validated and written first, so rejecting a parent row also rejects its children. Each table is
scanned twice: first its key columns, to find unknown foreign keys and duplicate keys, and then all columns, in one
pass that splits valid rows from rejected ones and counts both. Rejected rows go to ``quarantined_<table>``, with a
``reason`` and the number of identical ``copies`` that each row represents.
"""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from almoner.changes.change import DELIVERED_ROWS, RefusedInput, get_processed_ids
from almoner.changes.counters import (
    COUNTED,
    after_enrolments,
    assign_volunteer_tier,
    storing,
)
from almoner.changes.judging import is_dangling_key
from almoner.database import Database
from almoner.functions.logic import first_matching_name
from almoner.model.tables import LINKS, RELATIONSHIP_NAMES, TABLES, Table
from almoner.operators.frames import conform_to_schema, union_by_name
from almoner.operators.ordering import with_global_row_number
from almoner.operators.skew import flag_matches, lookup_join
from almoner.quality.rules import row_rules
from almoner.session import map_concurrently
from almoner.sources import export
from almoner.sources.files import Location
from almoner.sources.scratch import materialize_partitions, scratch_scope
from almoner.sources.sizes import has_small_input, lazy_plans
from almoner.sources.warehouse import (
    VersionMismatchError,
    Update,
    Warehouse,
    Written,
    open_output,
)

SUMMARY_TABLE = "load_summary"


def validate_rows(db: Database, table: Table, df: DataFrame) -> DataFrame:
    """Validate new rows for a table of ``db``, adding ``copies`` and a rejection ``reason`` (null for valid rows).

    Columns are matched by name. Missing columns are filled with null, except for the id column, which is generated.
    """
    if table.is_numbered and table.key[0] not in df.columns:
        numbered = with_global_row_number(df, df.columns, table.key[0])
        df = numbered.withColumn(
            table.key[0], F.col(table.key[0]) + db.last_id(table.name)
        )
    df = conform_to_schema(df, table.schema)

    flagged = _flag_duplicate_links(table, df)
    if has_small_input(df):
        key_violations = {
            key: df.groupBy(key).count().where(F.col("count") > 1).dropna()
            for key in table.key
        }
        with lazy_plans():
            flagged = db.flag_stored(flagged, *table.foreign_keys)
        flagged = flagged.withColumns(
            {f"unknown_{key}": is_dangling_key(key) for key in table.foreign_keys}
        )
    else:
        key_violations = _find_key_violations(db, table, df)
        for key in table.foreign_keys:
            flagged = flag_matches(
                flagged, key_violations[key], key, f"unknown_{key}", df
            )
    if table.key:
        flagged = flag_matches(
            flagged,
            db[table.name].select(*table.key).distinct(),
            table.key,
            "taken",
            df,
        )
    rejection_rules = {
        **row_rules(table),
        **{f"unknown_{key}": F.col(f"unknown_{key}") for key in table.foreign_keys},
        "repeated_key": (
            F.col("surplus") | F.col("taken") if table.key else F.lit(False)
        ),
    }
    validated = flagged.select(
        *table.columns, "copies", first_matching_name(rejection_rules).alias("reason")
    )
    return (
        _resolve_key_conflicts(table, validated, key_violations[table.key[0]])
        if len(table.key) == 1
        else validated
    )


def bulk_load(
    warehouse: Warehouse, db: Database, batches: Mapping[str, DataFrame]
) -> Update:
    """Validate and write new rows for the given tables of ``db``. Publishing the returned update appends them.

    Loaded volunteers get a tier derived from their participation count, and each loaded enrolment increments that
    count. The ids of quarantined rows stay reserved so that the rows can be fixed and appended later.
    """
    observations = {name: Observation() for name in batches}

    def validate_and_write(name: str) -> Written:
        df = validate_rows(db, TABLES[name], batches[name]).observe(
            observations[name], *_load_metrics(TABLES[name])
        )
        load_status = F.when(F.col("reason").isNull(), "loaded").otherwise("refused")
        return warehouse.write(
            name, df.withColumn("verdict", load_status), folder_per="verdict"
        )

    written, loaded = {}, {}
    for has_parents in (False, True):
        table_names = [
            name for name in batches if bool(TABLES[name].foreign_keys) == has_parents
        ]
        written |= map_concurrently(db.spark, validate_and_write, table_names)
        for name in table_names:
            loaded[name] = written[name].only("loaded").narrowed(TABLES[name].columns)
            df = warehouse.read(loaded[name])
            if name == "volunteers":
                df = assign_volunteer_tier(df)
            db = db.with_tables({name: union_by_name([db[name], df])})

    volunteer_update = (
        Update(replace={"volunteers": db.volunteers})
        if loaded.pop("volunteers", None)
        else Update()
    )
    if enrolments := loaded.get("participates_in"):
        volunteer_update = storing(
            after_enrolments(db.volunteers, warehouse.read(enrolments)),
            whole_table=True,
        )
        loaded[COUNTED] = enrolments
    table_metrics = {
        name: observations[name].get if written[name].folders else {}
        for name in batches
    }
    last_ids = {
        name: metrics["last_id"]
        for name, metrics in table_metrics.items()
        if metrics.get("last_id") is not None
    }
    return volunteer_update | Update(
        append={
            **loaded,
            **{
                f"quarantined_{name}": output.only("refused")
                for name, output in written.items()
            },
        },
        replace={
            SUMMARY_TABLE: warehouse.write(
                SUMMARY_TABLE, _build_load_summary(db.spark, table_metrics)
            )
        },
        issued_ids={
            name: max(last_id, db.issued_ids.get(name, last_id))
            for name, last_id in last_ids.items()
        },
    )


def _find_key_violations(
    db: Database, table: Table, df: DataFrame
) -> dict[str, DataFrame]:
    """Return the unknown foreign key values and duplicate entity key values, by column name.

    One scan covers all key columns. Violations are usually rare, so the full rows need not be shuffled.
    """
    columns = [*table.foreign_keys, *(table.key if len(table.key) == 1 else ())]
    counts = (
        df.groupingSets([[column] for column in columns], *columns)
        .count()
        .dropna(how="all", subset=columns)
    )
    # Each row has only one non-null key column. Join on a single string column to avoid skew on null keys.
    labelled = counts.withColumn(
        "value", F.coalesce(*map(_format_column_value, columns))
    )
    is_foreign_key = F.coalesce(
        F.lit(None), *map(_format_column_value, table.foreign_keys)
    ).isNotNull()
    labelled = labelled.where(is_foreign_key | (F.col("count") > 1))
    if table.foreign_keys:
        parent_keys = union_by_name(
            db.ids(key).select(_format_column_value(key).alias("value"))
            for key in table.foreign_keys
        )
        labelled = labelled.join(parent_keys, "value", "left_anti")
    return materialize_partitions(
        labelled.select(*columns, F.substring_index("value", "=", 1).alias("part")),
        "part",
        columns,
    )


def _format_column_value(column: str) -> Column:
    return F.concat(F.lit(f"{column}="), F.col(column).cast("string"))


def _flag_duplicate_links(table: Table, df: DataFrame) -> DataFrame:
    """Collapse duplicate links into one loadable row and one ``surplus`` row that counts the extra copies."""
    if len(table.key) < 2:
        return df.withColumns(
            {"surplus": F.lit(False), "copies": F.lit(1).cast("long")}
        )
    return _split_first_and_duplicates(df.groupBy(table.columns).count())


def _split_first_and_duplicates(row_counts: DataFrame) -> DataFrame:
    is_duplicate = F.explode(
        F.when(F.col("count") > 1, F.lit([False, True])).otherwise(F.lit([False]))
    )
    copies = F.when(F.col("surplus"), F.col("count") - 1).otherwise(1)
    return (
        row_counts.withColumn("surplus", is_duplicate)
        .withColumn("copies", copies)
        .drop("count")
    )


def _resolve_key_conflicts(
    table: Table, validated: DataFrame, duplicate_keys: DataFrame
) -> DataFrame:
    """Accept the lowest-sorting valid row per key and reject the rest. Only rows with duplicate keys are shuffled."""
    (key,) = table.key
    if duplicate_keys.isEmpty():
        return validated
    flagged = flag_matches(validated, duplicate_keys, key, "contested")
    is_candidate = F.col("contested") & F.col("reason").isNull()
    candidates = _split_first_and_duplicates(
        flagged.where(is_candidate).groupBy(table.columns).count()
    )
    row_struct = F.struct(*table.columns)
    is_duplicate = F.col("surplus") | (row_struct != F.col("least"))
    with_min_row = lookup_join(
        candidates, candidates.groupBy(key).agg(F.min(row_struct).alias("least")), key
    )
    resolved = with_min_row.withColumn("reason", F.when(is_duplicate, "repeated_key"))
    return union_by_name([flagged.where(~is_candidate), resolved]).select(
        validated.columns
    )


def _load_metrics(table: Table) -> list[Column]:
    return [
        F.sum("copies").alias("read"),
        F.sum(F.when(F.col("reason").isNull(), F.col("copies")).otherwise(0)).alias(
            "loaded"
        ),
        *([F.max(table.key[0]).alias("last_id")] if table.is_numbered else []),
    ]


def _build_load_summary(
    spark: SparkSession, table_metrics: Mapping[str, dict]
) -> DataFrame:
    def build_summary_row(name: str) -> Column:
        read, loaded = (
            F.lit(table_metrics[name].get(metric, 0)).cast("long")
            for metric in ("read", "loaded")
        )
        counts = (
            read.alias("rows_read"),
            loaded.alias("rows_loaded"),
            (read - loaded).alias("rows_refused"),
        )
        return F.struct(F.lit(name).alias("table_name"), *counts)

    return spark.range(1, numPartitions=1).select(
        F.inline(F.array(*map(build_summary_row, table_metrics)))
    )


def _split_tables(raw_db: Database) -> dict[str, DataFrame]:
    """Return one DataFrame per table. Relationship tables that share large files are partitioned in a single pass."""
    tables = {name: raw_db[name] for name in raw_db.names}
    for table_group, df in raw_db.scans(
        [TABLES[name] for name in RELATIONSHIP_NAMES]
    ).items():
        if len(table_group) > 1 and not has_small_input(df):
            tables |= materialize_partitions(
                df, "table_name", [table.name for table in table_group]
            )
    return tables


def _publish(warehouse: Warehouse, update: Update, strict: bool) -> None:
    if strict and (
        failure := warehouse.read(update.replace[SUMMARY_TABLE])
        .where(F.col("rows_refused") > 0)
        .first()
    ):
        raise RefusedInput(
            f"{failure.rows_refused} rows of {failure.table_name} break a declared rule"
        )
    warehouse.publish(update)


def run_load_database(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load a full export into validated tables and quarantine the rows that violate a declared constraint.

    The load is idempotent: a rerun returns the existing summary and changes nothing. Loading counts every
    enrolment, so it fails if an earlier job may have counted some already.
    """
    warehouse = open_output(spark, data_dir, output_dir)
    if SUMMARY_TABLE not in warehouse:
        if (
            COUNTED in warehouse
            or DELIVERED_ROWS in warehouse
            or get_processed_ids(warehouse) is not None
        ):
            raise VersionMismatchError(
                f"jobs have already changed the tables of {warehouse.folder}; load before any other"
            )
        raw_db = warehouse.database
        with scratch_scope(spark):
            truncation = Update(
                replace={
                    name: Written(TABLES[name].schema.jsonValue())
                    for name in raw_db.names
                }
            )
            _publish(
                warehouse,
                truncation
                | bulk_load(warehouse, Database.of(spark), _split_tables(raw_db)),
                strict,
            )
    return warehouse.table(SUMMARY_TABLE)


def run_append_folder(
    spark: SparkSession, data_dir: str, output_dir: str, strict: bool = False
) -> DataFrame:
    """Append a folder's Parquet tables to an existing warehouse, generating missing ids. Reruns change nothing."""
    warehouse = Warehouse(spark, output_dir)
    progress_key = f"appended {Location(spark, data_dir)}"
    if progress_key not in warehouse.version.progress:
        available_tables = [
            name for name in TABLES if export.has_table(spark, data_dir, name)
        ]
        batches = {
            name: spark.read.parquet(f"{data_dir}/{name}.parquet")
            for name in available_tables
        }
        if export.has_table(spark, data_dir, LINKS.name):
            batches |= {
                name: export.read_table(spark, data_dir, name)
                for name in RELATIONSHIP_NAMES
            }
        if not batches:
            raise FileNotFoundError(f"{data_dir} has no file named after a table")
        with scratch_scope(spark):
            update = bulk_load(warehouse, warehouse.database, batches)
            _publish(warehouse, replace(update, progress={progress_key: 1}), strict)
    return warehouse.table(SUMMARY_TABLE)
