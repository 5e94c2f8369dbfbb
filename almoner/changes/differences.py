"""Diff two database versions to produce an audit trail of inserts, deletes and updates."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.changes.replay.job import run_replay_request_log
from almoner.database import Database
from almoner.functions.logic import first_matching_name
from almoner.model.tables import TABLES, Table
from almoner.operators.frames import union_by_name
from almoner.session import map_concurrently
from almoner.sources.scratch import materialize, scratch_scope
from almoner.sources.sizes import (
    has_small_input,
    repartition_by_input_size,
    will_be_broadcast,
)
from almoner.sources.warehouse import Update, Warehouse, open_database, open_output

# Ids that differ only in this many low-order bits belong to the same block and share a checksum.
_BLOCK_BITS = 6


def diff_table(table: Table, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return ``(record_key, change, changed_columns, old, new)`` for each changed record.

    Entity rows are matched on their primary key and link rows on all columns, so duplicate links count once.
    Comparisons are null-safe, and strings must match exactly.
    """
    key_columns = list(table.key if len(table.key) == 1 else table.columns)
    if old_df.sameSemantics(new_df):
        old_df, new_df = old_df.limit(0), new_df.limit(0)
    elif len(key_columns) == 1 and table.is_numbered and not has_small_input(old_df):
        old_df, new_df = _drop_unchanged_blocks(table, old_df, new_df)
    # Shuffle once, before building the old/new structs: flat rows take far fewer shuffle bytes.
    combined = union_by_name(
        [
            old_df.withColumn("_new", F.lit(False)),
            new_df.withColumn("_new", F.lit(True)),
        ]
    )
    row_struct = F.struct(*table.columns)
    is_new = F.col("_new")
    row_versions = repartition_by_input_size(combined, *key_columns).select(
        *key_columns,
        F.when(~is_new, row_struct).alias("old"),
        F.when(is_new, row_struct).alias("new"),
    )
    paired = row_versions.groupBy(*key_columns).agg(
        *(F.any_value(side, ignoreNulls=True).alias(side) for side in ("old", "new"))
    )

    changed_columns = [
        F.when(~F.col("old")[name].eqNullSafe(F.col("new")[name]), name)
        for name in sorted(table.columns)
    ]
    change_type = first_matching_name(
        {"inserted": F.isnull("old"), "deleted": F.isnull("new")}, "updated"
    )
    return paired.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        F.array(*(F.col(name).cast("string") for name in key_columns)).alias(
            "record_key"
        ),
        change_type.alias("change"),
        F.when(change_type == "updated", F.array_compact(F.array(*changed_columns)))
        .otherwise(F.array())
        .alias("changed_columns"),
        "old",
        "new",
    )


def diff_database(old_db: Database, new_db: Database) -> dict[str, DataFrame]:
    """Run ``diff_table`` on every table present in either version."""
    table_names = [
        name for name in TABLES if name in old_db.names or name in new_db.names
    ]
    return map_concurrently(
        old_db.spark,
        lambda name: diff_table(TABLES[name], old_db[name], new_db[name]),
        table_names,
    )


def _drop_unchanged_blocks(
    table: Table, old_df: DataFrame, new_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Filter both versions to the id blocks that contain changes.

    Most rows of a large table are unchanged, so only per-block checksums are shuffled to locate the changes.
    Hashes of identical rows cancel out under XOR. If too many blocks differ to broadcast, all rows are kept.
    """
    block_id = F.shiftright(table.key[0], _BLOCK_BITS)
    row_hash = F.sha1(
        F.to_json(F.struct(*(F.col(name).cast("string") for name in table.columns)))
    )
    hashed_rows = union_by_name([old_df, new_df]).select(
        block_id.alias("_block"), row_hash.alias("digest")
    )
    xor_high, xor_low = (
        F.bit_xor(F.conv(F.substring("digest", start, 15), 16, 10).cast("long"))
        for start in (1, 16)
    )
    blocks = hashed_rows.groupBy("_block").agg(
        ((xor_high != 0) | (xor_low != 0)).alias("differs")
    )
    changed_blocks = materialize(blocks.where("differs").select("_block"))
    if not will_be_broadcast(changed_blocks):
        return old_df, new_df
    return tuple(
        df.join(changed_blocks, block_id.eqNullSafe(F.col("_block")), "left_semi")
        for df in (old_df, new_df)
    )


def _publish_changes(
    warehouse: Warehouse, changes: Mapping[str, DataFrame]
) -> DataFrame:
    warehouse.publish(
        Update(replace={f"changed_{name}": df for name, df in changes.items()})
    )
    published_dfs = (
        warehouse.table(f"changed_{name}").withColumn("table_name", F.lit(name))
        for name in changes
    )
    return union_by_name(
        df.select("table_name", "record_key", "change", "changed_columns")
        for df in published_dfs
    )


def run_diff_database_versions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    new_dir: str | None = None,
) -> DataFrame:
    """Diff the database against the version in ``new_dir`` or, by default, the result of replaying the request log.

    Each table's changes are published as ``changed_<table>``, with the old and new values.
    """
    old_db = open_database(spark, data_dir)
    warehouse_dir = str(open_output(spark, data_dir, output_dir).folder)
    if new_dir is None:
        run_replay_request_log(spark, data_dir, warehouse_dir)
    with scratch_scope(spark):
        changes = diff_database(old_db, open_database(spark, new_dir or warehouse_dir))
        return _publish_changes(open_output(spark, data_dir, warehouse_dir), changes)
