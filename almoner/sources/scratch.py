"""Materialize intermediate tables to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from almoner.operators.frames import empty
from almoner.sources.files import Location, TemporaryFolder
from almoner.sources.sizes import has_small_input

_scoped_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scoped_folder", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. A local session without it gets one that goes with the process."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(
        str(
            Location(spark, Path(tempfile.gettempdir()).as_uri()).new_temporary_folder(
                "almoner"
            )
        )
    )
    return sc.getCheckpointDir()


def scratch_location(spark: SparkSession) -> Location:
    """Return a unique path under the checkpoint directory. Its contents are deleted on process exit."""
    return _session_folder(spark, shared_folder(spark)) / uuid4().hex


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write the DataFrame to scratch storage and read it back, so that it is computed only once.

    This truncates lineage like a checkpoint. Parquet also enables downstream column pruning and gives
    the optimizer accurate size statistics. ``spark`` is the session used to read the result.
    """
    spark = spark or rows.sparkSession
    path = _new_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize the DataFrame and return it with the aggregate metrics observed during the write."""
    observation = Observation()
    materialized = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return materialized, observation.get


def materialize_partitions(
    rows: DataFrame, partition_column: str, values: Iterable[str]
) -> dict[str, DataFrame]:
    """Materialize in one partitioned write and return a DataFrame per value. Values must not need path escaping."""
    spark = rows.sparkSession
    path = _new_path(rows.sparkSession)
    rows.write.partitionBy(partition_column).parquet(path)
    partition_dirs = Location(spark, path).child_names()
    schema = rows.drop(partition_column).schema

    def read_partition(name: str) -> DataFrame:
        return (
            spark.read.schema(schema).parquet(f"{path}/{name}")
            if name in partition_dirs
            else empty(spark, schema)
        )

    return {value: read_partition(f"{partition_column}={value}") for value in values}


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize a reused DataFrame if its input is large. Small ones are cheaper to recompute than to write."""
    return rows if has_small_input(rows) else materialize(rows)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized in this context when it exits, rather than on process exit."""
    scratch_dir = _new_folder(spark, shared_folder(spark))
    token = _scoped_folder.set(scratch_dir)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        scratch_dir.discard()


def make_iteration_materializer(
    spark: SparkSession,
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that materializes an iteration's result and then deletes the previous one."""
    step_dirs = []

    def materialize_step(rows: DataFrame) -> DataFrame:
        step_dirs.append(_current_folder(spark).new_temporary_folder("step"))
        rows.write.parquet(f"{step_dirs[-1]}/table")
        if len(step_dirs) > 1:
            step_dirs.pop(0).discard()
        return spark.read.schema(rows.schema).parquet(f"{step_dirs[-1]}/table")

    return materialize_step


def _new_path(spark: SparkSession) -> str:
    return f"{_current_folder(spark)}/{uuid4().hex}"


def _current_folder(spark: SparkSession) -> TemporaryFolder:
    return _scoped_folder.get() or _session_folder(spark, shared_folder(spark))


def _new_folder(spark: SparkSession, parent: str) -> TemporaryFolder:
    return Location(spark, parent).new_temporary_folder("scratch")


_session_folder = cache(_new_folder)
