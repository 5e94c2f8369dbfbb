"""Deduplication of supporters who were registered more than once in the same role."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.changes.change import Change
from almoner.database import Database
from almoner.model.tables import Table, get_child_tables
from almoner.operators.frames import union_by_name
from almoner.operators.skew import lookup_join, with_group_aggregates
from almoner.plans.donors.identities import TABLE_BY_ROLE, resolve_supporter_identities
from almoner.sources.scratch import materialize, scratch_scope
from almoner.sources.warehouse import Update, open_output

MERGED_SUPPORTERS_TABLE = "merged_supporters"


def merge_duplicate_supporters(db: Database) -> Change:
    """Keep the record with the lowest id per person and role, and reassign its duplicates' deposits and links to it.

    The surviving record's links are deduplicated; all deposits are kept. Each outcome row lists the ids merged
    into one survivor, the number of rows reassigned to it, and its row count after the merge.
    """
    survivor_map = materialize(_map_duplicates_to_survivors(db))
    tables = {}
    merge_stats = [survivor_map.where(F.col("record_id") != F.col("survivor_id"))]
    for role, entity in TABLE_BY_ROLE.items():
        key = f"{role}_id"
        id_mapping = survivor_map.where(F.col("role") == role).select(
            F.col("record_id").alias(key), "survivor_id"
        )
        tables[entity] = db[entity].join(
            id_mapping.where(F.col(key) != F.col("survivor_id")), key, "left_anti"
        )
        for child in get_child_tables(key):
            tables[child.name], moved_counts = _moved(
                db[child.name], child, key, id_mapping
            )
            merge_stats.append(moved_counts.withColumn("role", F.lit(role)))

    outcomes = union_by_name(merge_stats).groupBy("role", "survivor_id")
    outcomes = outcomes.agg(
        F.sort_array(F.collect_list("record_id")).alias("removed_ids"),
        F.zeroifnull(F.sum("moved")).alias("rows_moved"),
        F.count("moved").alias("rows_after"),
    )
    return Change(
        outcomes, Update() if survivor_map.isEmpty() else Update(replace=tables)
    )


def _map_duplicates_to_survivors(db: Database) -> DataFrame:
    """Return ``(role, record_id, survivor_id)`` for each record that shares its person and role with another."""
    records = materialize(
        resolve_supporter_identities(db).where(F.col("record_count") > 1)
    )
    grouped = with_group_aggregates(
        records,
        ["person_role", "person_id", "role"],
        records,
        survivor_id=F.min("record_id"),
        records=F.count("*"),
    )
    return grouped.where(F.col("records") > 1).select(
        "role", "record_id", "survivor_id"
    )


def _moved(
    df: DataFrame, table: Table, key: str, id_mapping: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the table with ``key`` remapped to survivor ids, and the count of rows ``moved`` into each survivor row."""
    remapped = lookup_join(df, id_mapping, key, "left").withColumns(
        {
            "moved": (F.col(key) != F.col("survivor_id")).cast("long"),
            key: F.coalesce("survivor_id", key),
        }
    )
    survivor_rows = remapped.where(F.col("survivor_id").isNotNull())
    if key in table.key:
        survivor_rows = survivor_rows.groupBy(*table.columns, "survivor_id").agg(
            F.sum("moved").alias("moved")
        )
        remapped = union_by_name(
            [remapped.where(F.isnull("survivor_id")), survivor_rows]
        )
    return remapped.select(table.columns), survivor_rows.select("survivor_id", "moved")


def run_merge_duplicate_supporters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge duplicate donors, members and volunteers, and return the merges made by this run.

    Removed ids are never reissued, and ``merged_supporters`` keeps the merge history across runs.
    """
    warehouse = open_output(spark, data_dir, output_dir)
    db = warehouse.database
    with scratch_scope(spark):
        change = merge_duplicate_supporters(db)
        merges = warehouse.write(MERGED_SUPPORTERS_TABLE, change.outcomes)
        last_ids = db.last_ids(*(f"{role}_id" for role in TABLE_BY_ROLE))
        warehouse.publish(
            change.update
            | Update(append={MERGED_SUPPORTERS_TABLE: merges}, issued_ids=last_ids)
        )
    return warehouse.read(merges)
