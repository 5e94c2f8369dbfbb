"""Small helpers for shaping DataFrames."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_REPEAT_BLOCK_SIZE = 4096


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, reorder and cast columns to match ``schema``, filling missing columns with null."""
    existing_columns = set(df.columns)
    return df.select(
        [
            (F.col(field.name) if field.name in existing_columns else F.lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in schema
        ]
    )


def empty(spark: SparkSession, schema: StructType) -> DataFrame:
    return conform_to_schema(spark.range(1).select().limit(0), schema)


def repeat_rows(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, adding a zero-based index in ``index_col``.

    Indices are generated in blocks spread across partitions, so a huge count does not overload one task.
    """
    max_index = F.col(count_col).cast("long") - 1
    blocks = df.where(max_index >= 0).withColumn(
        "_first", F.explode(F.sequence(F.lit(0), max_index, F.lit(_REPEAT_BLOCK_SIZE)))
    )
    indices = F.sequence(
        "_first", F.least(max_index, F.col("_first") + _REPEAT_BLOCK_SIZE - 1)
    )
    return (
        blocks.repartition(*blocks.columns)
        .withColumn(index_col, F.explode(indices))
        .drop("_first")
    )
