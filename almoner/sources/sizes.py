"""Compare Spark's query plan size estimates with the session's broadcast threshold, without triggering a job."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame

from almoner.session import shuffle_partitions

# Target on-disk input bytes per aggregation or sort task. The data is 10 to 30 times larger in memory.
TASK_BYTES = "spark.almoner.taskBytes"
DEFAULT_TASK_BYTES = 4 << 20

_SINGLE_PARTITION_BYTES = 1 << 20

# The size Spark reports for a source without statistics, such as a JDBC read.
_UNKNOWN_BYTES = 2**63 - 1

_planning_lazily = ContextVar("planning_lazily", default=False)


@contextmanager
def lazy_plans() -> Iterator[None]:
    """Treat every input as small, so that plans built in this context skip hot key detection and materialization."""
    token = _planning_lazily.set(True)
    try:
        yield
    finally:
        _planning_lazily.reset(token)


def is_planning_lazily() -> bool:
    return _planning_lazily.get()


def has_small_input(df: DataFrame) -> bool:
    """Return whether the total input size is within the broadcast threshold. Always true under ``lazy_plans``."""
    return is_planning_lazily() or input_bytes(df) <= _broadcast_threshold(df)


def coalesce_if_small(df: DataFrame) -> DataFrame:
    """Coalesce a small input (at most 1 MiB) to one partition, so that aggregations and joins avoid a shuffle."""
    return (
        df.coalesce(1)
        if input_bytes(df) <= min(_broadcast_threshold(df), _SINGLE_PARTITION_BYTES)
        else df
    )


def repartition_by_input_size(
    df: DataFrame, *keys: str, source: DataFrame | None = None, weight: int = 1
) -> DataFrame:
    """Repartition a large DataFrame by key, scaling the partition count to its input size or that of ``source``.

    Aggregations and joins on those keys need no further shuffle, and partition size does not grow with the table.
    ``weight`` multiplies the partition count, for tasks that aggregate or sort their rows more than once.
    """
    source = df if source is None else source
    if has_small_input(source):
        return df
    total_bytes = input_bytes(source)
    bytes_per_task = int(df.sparkSession.conf.get(TASK_BYTES, str(DEFAULT_TASK_BYTES)))
    num_partitions = (
        total_bytes // bytes_per_task + 1 if total_bytes < _UNKNOWN_BYTES else 1
    )
    return df.repartition(
        weight * max(num_partitions, shuffle_partitions(df.sparkSession)), *keys
    )


def will_be_broadcast(df: DataFrame) -> bool:
    return (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= _broadcast_threshold(df)
    )


def input_bytes(df: DataFrame) -> int:
    """Return the estimated total size in bytes of the DataFrame's inputs."""
    scans = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(scans.apply(i).stats().sizeInBytes() for i in range(scans.size()))


def _broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
