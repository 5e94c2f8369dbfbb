"""Skew-resistant running aggregates, ranks and row numbers.

A window function sorts each group in one task, so plain windows are used only for non-skewed groups. A hot
group is range-partitioned by its sort order; each range is processed independently and then combined with
a single offset from the preceding ranges. ``source`` is an optional, cheaper DataFrame to scan for
hot keys, as in ``lookup_join``.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from almoner.operators.skew import split_hot_groups
from almoner.sources.scratch import materialize

Order = Sequence[Column | str]


def sum_before(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    source: DataFrame | None = None,
    **values: Column
) -> DataFrame:
    """Add each value's sum over the group's preceding rows (0 for the first row). ``order`` must have no ties."""
    return _with_running_aggregates(
        *split_hot_groups(rows, keys, source),
        keys,
        order,
        values,
        F.sum,
        _null_safe_add
    )


def max_before(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    source: DataFrame | None = None,
    **values: Column
) -> DataFrame:
    """Add each value's maximum over the group's preceding rows. ``order`` must have no ties.

    For a struct whose leading fields are the sort columns, this gives the last preceding non-null value.
    """
    return _with_running_aggregates(
        *split_hot_groups(rows, keys, source), keys, order, values, F.max, F.greatest
    )


def with_group_position(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    output_col: str,
    source: DataFrame | None = None,
) -> DataFrame:
    """Add a zero-based row number within each group. ``order`` must have no ties."""
    return sum_before(rows, keys, order, source, **{output_col: F.lit(1)})


def rank(
    rows: DataFrame,
    keys: Sequence[str],
    sort_col: str,
    output_col: str,
    descending: bool = False,
    source: DataFrame | None = None,
) -> DataFrame:
    """Add each row's rank within its group, as in SQL ``RANK()``. Nulls sort first in either direction."""
    order = F.desc_nulls_first(sort_col) if descending else F.asc_nulls_first(sort_col)
    regular_rows, hot_rows = split_hot_groups(rows, keys, source)
    ranked = regular_rows.withColumn(
        output_col, F.rank().over(Window.partitionBy(*keys).orderBy(order)).cast("long")
    )
    if hot_rows is None:
        return ranked

    # Salting with a hash lets a large tie span several ranges. Tied rows in earlier ranges must not raise the
    # rank, so they are subtracted. Only values at a range boundary can span ranges, and there are few of those.
    ranges = _range_partition(hot_rows, keys, [order, F.xxhash64(*hot_rows.columns)])
    tie_key = F.struct(*keys, sort_col)
    bounds = ranges.groupBy(*keys, "_range").agg(
        F.array(F.min(tie_key), F.max(tie_key)).alias("edges")
    )
    boundary_keys = F.broadcast(bounds.select(F.explode("edges").alias("_tie")))
    boundary_rows = ranges.join(boundary_keys, tie_key == F.col("_tie"), "left_semi")
    with_offsets = _with_range_offsets(
        ranges, ranges, keys, {"_earlier": F.lit(1)}, F.sum
    )
    with_offsets = _with_range_offsets(
        with_offsets, boundary_rows, [*keys, sort_col], {"_tied": F.lit(-1)}, F.sum
    )
    local_rank = F.rank().over(Window.partitionBy(*keys, "_range").orderBy(order))
    hot_ranked = with_offsets.withColumn(
        output_col, _null_safe_add(F.col("_earlier"), F.col("_tied")) + local_rank
    )
    return ranked.unionByName(hot_ranked.select(ranked.columns))


def with_global_row_number(
    rows: DataFrame, order: Order, output_col: str, where: Column | None = None
) -> DataFrame:
    """Add consecutive, one-based global row numbers to rows matching ``where``; other rows get null.

    The rows are range-partitioned, sorted and materialized once, so reusing the result does not repeat
    that work. Only one summary row per partition is collected to the driver.
    """
    flagged = rows.withColumn(
        "_skipped", F.lit(False) if where is None else ~F.coalesce(where, F.lit(False))
    )
    sorted_rows = flagged.repartitionByRange(*order).sortWithinPartitions(
        "_skipped", *order
    )
    indexed = materialize(
        sorted_rows.withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = (
        indexed.where(~F.col("_skipped"))
        .groupBy("_range")
        .agg(F.min("_place"), F.count("*"))
        .collect()
    )

    offsets = [0] * (max((row[0] for row in partition_stats), default=0) + 1)
    running_count = 0
    for partition_id, min_row_id, count in sorted(partition_stats):
        offsets[partition_id] = running_count + 1 - min_row_id
        running_count += count
    offset = F.get(
        F.split(F.lit(",".join(map(str, offsets))), ",").cast("array<bigint>"), "_range"
    )
    row_number = F.when(~F.col("_skipped"), F.col("_place") + offset)
    return indexed.withColumn(output_col, row_number).drop(
        "_skipped", "_range", "_place"
    )


def _with_running_aggregates(
    regular_rows: DataFrame,
    hot_rows: DataFrame | None,
    keys: Sequence[str],
    order: Order,
    values: Mapping[str, Column],
    aggregate: Callable[[Column], Column],
    merge: Callable[[Column, Column], Column],
) -> DataFrame:
    def build_aggregates(
        partition_cols: Sequence[str], get_offset: Callable[[str], Column]
    ) -> dict[str, Column]:
        window = _preceding_rows_window(partition_cols, order)
        return {
            name: merge(get_offset(name), aggregate(value).over(window))
            for name, value in values.items()
        }

    result = regular_rows.withColumns(build_aggregates(keys, lambda name: F.lit(None)))
    if hot_rows is None:
        return result
    ranges = _range_partition(hot_rows, keys, order)
    with_offsets = _with_range_offsets(ranges, ranges, keys, values, aggregate)
    return result.unionByName(
        with_offsets.withColumns(build_aggregates([*keys, "_range"], F.col)).drop(
            "_range"
        )
    )


def _range_partition(rows: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    # Range boundaries can differ between evaluations, so materialize the partitions before using them.
    return materialize(
        rows.repartitionByRange(*keys, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    )


def _with_range_offsets(
    rows: DataFrame,
    ranges: DataFrame,
    keys: Sequence[str],
    values: Mapping[str, Column],
    aggregate: Callable[[Column], Column],
) -> DataFrame:
    """Add each value's aggregate over the group's rows in preceding ``ranges``, or null if there are none."""
    join_key = F.struct(*keys, "_range").alias("_piece")
    window = _preceding_rows_window(keys, ["_range"])
    subtotals = ranges.groupBy(*keys, "_range").agg(
        *(aggregate(value).alias(name) for name, value in values.items())
    )
    offsets = subtotals.select(
        join_key, *(aggregate(F.col(name)).over(window).alias(name) for name in values)
    )
    # Only a range's first group can start in an earlier range, so at most one row per partition is broadcast.
    offsets = F.broadcast(offsets.dropna(how="all", subset=list(values)))
    return rows.select("*", join_key).join(offsets, "_piece", "left").drop("_piece")


def _preceding_rows_window(keys: Sequence[str], order: Order) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _null_safe_add(first: Column, second: Column) -> Column:
    return F.coalesce(first, F.lit(0)) + F.coalesce(second, F.lit(0))
