"""Replay of the request log in request id order.

Each request follows the rules of the operation for its kind, as if it were a single-request batch. A setup
step uses the id assigned to its parent request. New ids are generated sequentially from the last stored id.
As with a database sequence, manually assigned ids do not advance the sequence, and a new record whose
generated id collides with one is rejected as ``id_taken``.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.changes.change import (
    OUTCOMES_SUFFIX,
    read_previous_outcomes,
    build_update_with_outcomes,
    get_pending_requests,
)
from almoner.changes.replay.stages import replay_requests
from almoner.sources.scratch import scratch_scope
from almoner.sources.warehouse import Warehouse, open_output, read_requests

JOB_NAME = "replay"
OUTCOMES_TABLE = JOB_NAME + OUTCOMES_SUFFIX
DEFAULT_REQUESTS_PER_BATCH = 500_000_000


def replay_next_batch(warehouse: Warehouse, requests: DataFrame, size: int) -> bool:
    """Apply and publish approximately ``size`` pending requests, lowest ids first. Return whether any remain."""
    batch = get_pending_requests(warehouse, requests)
    pending_count, first_id, last_id = batch.agg(
        F.count("*"), F.min("request_id"), F.max("request_id")
    ).first()
    if not pending_count and OUTCOMES_TABLE in warehouse:
        return False
    cutoff_id = last_id
    if pending_count > size:
        cutoff_id = max(
            first_id,
            batch.agg(F.percentile_approx("request_id", size / pending_count)).first()[
                0
            ],
        )
        batch = batch.where(F.col("request_id") <= cutoff_id)

    # Resume the id sequences from the previous batch unless another job has written since.
    version = warehouse.version
    last_issued = (
        version.progress
        if version.progress.get(OUTCOMES_TABLE) == version.number
        else None
    )
    with scratch_scope(warehouse.spark):
        change = replay_requests(
            warehouse.database,
            batch,
            read_previous_outcomes(warehouse, JOB_NAME),
            last_issued,
        )
        update = build_update_with_outcomes(change, batch, OUTCOMES_TABLE)
        warehouse.publish(
            replace(
                update, progress={**update.progress, OUTCOMES_TABLE: version.number + 1}
            )
        )
    return cutoff_id != last_id


def run_replay_request_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    requests_per_batch: int = DEFAULT_REQUESTS_PER_BATCH,
) -> DataFrame:
    """Apply the whole mixed request log in order and publish the resulting database.

    A long log is published in batches, and a restart resumes after the last published batch. The result does
    not depend on batch boundaries.
    """
    warehouse = open_output(spark, data_dir, output_dir)
    requests = read_requests(spark, data_dir)
    while replay_next_batch(warehouse, requests, requests_per_batch):
        pass
    return warehouse.table(OUTCOMES_TABLE)
