"""Read a Parquet export: a directory with one ``<table>.parquet`` file or subdirectory per table.

Relationships are either combined in ``links.parquet`` or stored as separate tables. Every table is
read with its declared schema to avoid running a schema inference job.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.model.requests import REQUESTS
from almoner.model.tables import (
    ANNOTATIONS,
    DELIVERY,
    LINKS,
    RELATIONSHIP_NAMES,
    TABLES,
)
from almoner.operators.frames import conform_to_schema, empty, union_by_name
from almoner.sources.files import Location

DECLARED_TABLES = {
    **TABLES,
    LINKS.name: LINKS,
    REQUESTS.name: REQUESTS,
    DELIVERY.name: DELIVERY,
}


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return Location(spark, f"{data_dir}/{name}.parquet").exists()


def table_bytes(spark: SparkSession, data_dir: str, name: str) -> int:
    """Return a table's size in bytes, which changes when files are added or removed."""
    return Location(spark, f"{data_dir}/{name}.parquet").size()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a declared table, the combined links table or the request log."""
    schema = DECLARED_TABLES[name].schema
    if name in RELATIONSHIP_NAMES and has_table(spark, data_dir, LINKS.name):
        return unstack_links(read_table(spark, data_dir, LINKS.name), name)
    if name == LINKS.name and not has_table(spark, data_dir, name):
        return stack_links(
            lambda relationship: read_table(spark, data_dir, relationship)
        )
    if name == ANNOTATIONS.name and not has_table(spark, data_dir, name):
        return empty(spark, schema)
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Return a streaming DataFrame over a table's existing and newly added files."""
    if not has_table(spark, data_dir, name):
        raise FileNotFoundError(f"{data_dir} has no {name}.parquet to follow")
    reader = spark.readStream.schema(DECLARED_TABLES[name].schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source rejects a single file path but accepts a glob that matches only that file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def unstack_links(links: DataFrame, relationship: str) -> DataFrame:
    return links.where(F.col("kind") == relationship).select(
        TABLES[relationship].columns
    )


def stack_links(read: Callable[[str], DataFrame]) -> DataFrame:
    return conform_to_schema(
        union_by_name(
            read(name).withColumn("kind", F.lit(name)) for name in RELATIONSHIP_NAMES
        ),
        LINKS.schema,
    )
