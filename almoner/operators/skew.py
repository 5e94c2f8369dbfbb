"""Skew-aware joins for data in which one key holds a large share of the rows.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle, and
it considers input size alone. It therefore misses joins against an aggregate and joins that fan out. The
joins here detect hot keys first and distribute each over as many tasks as it needs. Which keys count as
hot affects only partitioning, never the result.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from almoner.session import shuffle_partitions
from almoner.sources.scratch import materialize
from almoner.sources.sizes import (
    has_small_input,
    is_planning_lazily,
    repartition_by_input_size,
    coalesce_if_small,
    will_be_broadcast,
)

# Minimum row count for a hot key; smaller keys are not worth salting.
HOT_KEY_ROWS = "spark.almoner.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

# Expected number of sampled rows for a key at that threshold.
_SAMPLES_PER_HOT_KEY = 100

# Maximum number of keys to push down to a scan as an IN filter.
_MAX_PUSHED_KEYS = 1000

Keys = str | Sequence[str]


def find_hot_keys(rows: DataFrame, keys: Keys) -> dict[int, int]:
    """Return a mapping from each hot key's hash to the number of tasks it needs.

    A key is hot if it has more than half the rows of an average partition, so there are at most twice as
    many hot keys as shuffle partitions, regardless of table size. Small inputs are skipped.
    """
    if has_small_input(rows):
        return {}
    num_slots = 2 * shuffle_partitions(rows.sparkSession)
    threshold = _hot_key_threshold(rows)
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / threshold)
    sampled_keys = rows.select(_key_hash(keys).alias("key")).sample(
        fraction=fraction, seed=0
    )
    counts = (
        sampled_keys.rollup("key")
        .agg(F.count("*").alias("rows"))
        .where(F.col("rows") >= threshold * fraction)
    )
    top_counts = dict(counts.orderBy(F.desc("rows")).limit(num_slots + 1).collect())
    rows_per_slot = top_counts.pop(None, 0) / num_slots
    return {
        key: math.ceil(count / rows_per_slot)
        for key, count in top_counts.items()
        if count > rows_per_slot
    }


def split_hot_groups(
    rows: DataFrame, keys: Keys, source: DataFrame | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split into non-hot and hot rows (``None`` if there are no hot keys). See ``lookup_join`` for ``source``."""
    hot_keys = find_hot_keys(rows if source is None else source, keys)
    if not hot_keys:
        return rows, None
    is_hot = _key_hash(keys).isin(list(hot_keys))
    if source is not rows:
        rows = materialize(rows)
    return rows.where(~is_hot), rows.where(is_hot)


def aggregate_high_cardinality(
    rows: DataFrame,
    keys: Keys,
    agg_fn: Callable[[DataFrame], DataFrame],
    weight: int = 1,
) -> DataFrame:
    """Apply ``agg_fn``, which groups by at least ``keys``, to data with nearly as many groups as rows.

    Spark's partial aggregation would hold every group of a file split in one task. Here only hot keys are
    pre-aggregated, so ``agg_fn`` must also accept its own output. See ``repartition_by_input_size`` for ``weight``.
    """
    non_hot_rows, hot_rows = split_hot_groups(rows, keys, rows)
    pre_aggregated = (
        non_hot_rows if hot_rows is None else non_hot_rows.unionByName(agg_fn(hot_rows))
    )
    return agg_fn(
        repartition_by_input_size(
            pre_aggregated, *_key_names(keys), source=rows, weight=weight
        )
    )


def with_group_aggregates(
    rows: DataFrame, keys: Keys, source: DataFrame | None = None, **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row, using a broadcast join for hot keys and a window for the rest."""
    non_hot_rows, hot_rows = split_hot_groups(rows, keys, source)
    window = Window.partitionBy(*_key_names(keys))
    result = non_hot_rows.withColumns(
        {name: aggregate.over(window) for name, aggregate in aggregates.items()}
    )
    if hot_rows is None:
        return result
    # Broadcast one row per hot key. Wrapping the key in a struct makes the join null-safe.
    join_key = F.struct(*_key_names(keys)).alias("_group")
    hot_aggs = hot_rows.groupBy(*_key_names(keys)).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    joined = hot_rows.select("*", join_key).join(
        F.broadcast(hot_aggs.select(join_key, *aggregates)), "_group"
    )
    return result.unionByName(joined.drop("_group"))


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Keys,
    how: str = "inner",
    source: DataFrame | None = None,
) -> DataFrame:
    """Join potentially skewed rows to a lookup table that has one or a few rows per key.

    Spark broadcasts the table if it is under the session's broadcast threshold. If ``rows`` is small instead,
    the table is filtered to its keys during the scan. If both are large, the rows of a hot key are
    salted and the matching lookup rows are replicated once per salt. Salting treats null like any other
    key, so skew from null keys is handled too.

    Detecting hot keys requires a pass over the key column. If ``rows`` is expensive to compute, pass the
    table it was derived from as ``source`` to scan that instead.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a lookup keeps only rows of its left side, so it cannot be a {how} join"
        )
    source = rows if source is None else source
    if has_small_input(source):
        if not has_small_input(table):
            table = filter_by_batch_keys(
                table, materialize(rows.select(_key_names(on)).distinct()), on
            )
        return rows.join(table, _key_names(on), how)
    hot_keys = {} if will_be_broadcast(table) else find_hot_keys(source, on)
    if not hot_keys:
        return rows.join(table, _key_names(on), how)
    num_salts = _salt_count(on, hot_keys)
    # Salting by partition id separates even identical rows, and a retried task gives each row the same salt.
    salted = rows.withColumn("_salt", F.pmod(F.spark_partition_id(), num_salts))
    replicated = table.withColumn("_salt", _explode_salts(num_salts))
    return salted.join(replicated, [*_key_names(on), "_salt"], how).drop("_salt")


def filter_by_batch_keys(table: DataFrame, batch: DataFrame, on: Keys) -> DataFrame:
    """Filter a large table to the keys in ``batch``, which should be cheap to read.

    If the batch has few distinct values in the first key column, they are pushed down so the scan can skip
    files and pages. Scan cost then scales with the batch, provided the table is written in key order.
    """
    first_key, *other_keys = _key_names(on)
    values = (
        coalesce_if_small(batch)
        .select(first_key)
        .dropna()
        .distinct()
        .take(_MAX_PUSHED_KEYS + 1)
    )
    if len(values) <= _MAX_PUSHED_KEYS and isinstance(
        table.schema[first_key].dataType, IntegralType
    ):
        table = table.where(
            F.expr(
                f"`{first_key}` IN ({', '.join(str(value) for (value,) in values) or 'NULL'})"
            )
        )
        if not other_keys:
            return table
    return table.join(
        batch.select(first_key, *other_keys).distinct(),
        [first_key, *other_keys],
        "left_semi",
    )


@contextmanager
def repeated_lookups(
    rows: DataFrame, on: Keys
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that left-joins ``rows`` to a lookup table, shuffling ``rows`` only once across calls."""
    if has_small_input(rows):
        yield lambda table: rows.join(table, _key_names(on), "left")
        return
    num_salts = _salt_count(on, find_hot_keys(rows, on))
    join_keys = [*_key_names(on), "_salt"]
    salted = rows.withColumn("_salt", _row_salt(rows, num_salts))
    cached = (
        salted.repartition(shuffle_partitions(rows.sparkSession), *join_keys)
        .sortWithinPartitions(*join_keys)
        .persist()
    )
    try:
        yield lambda table: cached.join(
            table.withColumn("_salt", _explode_salts(num_salts)), join_keys, "left"
        ).drop("_salt")
    finally:
        cached.unpersist()


def flag_matches(
    rows: DataFrame,
    table: DataFrame,
    on: Keys,
    flag_col: str,
    source: DataFrame | None = None,
) -> DataFrame:
    """Add a boolean column indicating whether the row's key exists in ``table``, whose keys must be unique."""
    flagged_keys = table.select(*_key_names(on), F.lit(True).alias(flag_col))
    return lookup_join(rows, flagged_keys, on, "left", source).withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def many_to_many_join(left: DataFrame, right: DataFrame, on: Keys) -> DataFrame:
    """Inner-join two DataFrames that may both have many rows per key.

    The cost of a key is the product of its two row counts. Expensive keys are salted on a 2D grid:
    each left record is assigned to one grid row and each right record to one grid column, so every pair
    is joined in exactly one cell.
    """
    grid_rows, grid_cols = (
        ({}, {}) if is_planning_lazily() else _plan_salt_grids(left, right, on)
    )
    if not grid_rows:
        return left.join(right, _key_names(on))
    grid_height = _salt_count(on, grid_rows)
    grid_width = _salt_count(on, grid_cols)
    left = left.withColumn("_line", _row_salt(left, grid_height)).withColumn(
        "_column", _explode_salts(grid_width)
    )
    right = right.withColumn("_column", _row_salt(right, grid_width)).withColumn(
        "_line", _explode_salts(grid_height)
    )
    # An explicit partition count stops AQE from coalescing partitions with small input but large output.
    join_keys = [*_key_names(on), "_line", "_column"]
    num_partitions = shuffle_partitions(left.sparkSession)
    return (
        left.repartition(num_partitions, *join_keys)
        .join(right.repartition(num_partitions, *join_keys), join_keys)
        .drop("_line", "_column")
    )


def _plan_salt_grids(
    left: DataFrame, right: DataFrame, on: Keys
) -> tuple[dict[int, int], dict[int, int]]:
    """Return the row and column counts of each hot key's salt grid, chosen to minimize replication."""
    num_slots = 2 * shuffle_partitions(left.sparkSession)
    threshold = _hot_key_threshold(left)
    key_hash = _key_hash(on).alias("key")
    tagged_keys = left.select(key_hash, F.lit(True).alias("is_left")).unionAll(
        right.select(key_hash, F.lit(False))
    )
    key_counts = tagged_keys.groupBy("key").agg(
        F.greatest(F.count_if("is_left"), F.lit(1.0)).alias("left"),
        F.greatest(F.count_if(~F.col("is_left")), F.lit(1.0)).alias("right"),
    )
    pair_counts = key_counts.withColumn("pairs", F.col("left") * F.col("right")).where(
        F.col("pairs") > threshold
    )
    top_keys = pair_counts.orderBy(F.desc("pairs")).limit(num_slots).collect()
    pairs_per_cell = max(threshold, sum(row.pairs for row in top_keys) / num_slots)
    grid_rows, grid_cols = {}, {}
    for row in top_keys:
        num_cells = math.ceil(row.pairs / pairs_per_cell)
        grid_rows[row.key] = min(
            num_cells, math.ceil(math.sqrt(num_cells * row.left / row.right))
        )
        grid_cols[row.key] = math.ceil(num_cells / grid_rows[row.key])
    return grid_rows, grid_cols


def _salt_count(keys: Keys, counts_by_hash: Mapping[int, int]) -> Column:
    """Return the salt count for a row's key, rounded up to a power of two so only a few IN checks are needed."""
    hashes_by_count = defaultdict(list)
    for key_hash, count in counts_by_hash.items():
        hashes_by_count[1 << (count - 1).bit_length()].append(key_hash)
    key_hash = _key_hash(keys)
    return F.coalesce(
        *(
            F.when(key_hash.isin(hashes), count)
            for count, hashes in hashes_by_count.items()
        ),
        F.lit(1),
    )


def _row_salt(rows: DataFrame, num_salts: Column) -> Column:
    return F.pmod(F.xxhash64(*rows.columns), num_salts).cast("int")


def _explode_salts(num_salts: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), num_salts - 1))


def _key_names(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def _key_hash(keys: Keys) -> Column:
    return F.xxhash64(*_key_names(keys))


def _hot_key_threshold(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get(HOT_KEY_ROWS, str(DEFAULT_HOT_KEY_ROWS)))
