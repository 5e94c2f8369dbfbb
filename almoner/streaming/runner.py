"""Write a stream to a warehouse with exactly-once semantics for each micro-batch."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame

from almoner.operators.frames import empty
from almoner.sources.scratch import scratch_scope
from almoner.sources.warehouse import Update, Warehouse


def process_stream(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    build_update: Callable[[DataFrame], Update],
    poll_every: str | None = None,
) -> None:
    """Publish ``build_update(batch_df)`` for each micro-batch until the input is exhausted, or indefinitely if polling.

    On restart, Spark replays the unfinished batch from its checkpoint with the same batch id. The id is
    committed atomically with the batch's rows, so an already committed batch is not published again.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= warehouse.version.progress.get(name, -1):
            # Already committed, but Spark must still execute the batch to update its state store.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(warehouse.spark):
            warehouse.publish(
                replace(build_update(batch_df), progress={name: batch_id})
            )

    checkpoint = warehouse.own_folder(f"streams/{name}")
    if name in warehouse.version.progress and not checkpoint.exists():
        raise FileNotFoundError(
            f"{checkpoint} is gone, so the stream cannot tell which files it has taken"
        )

    query = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", str(checkpoint))
        .trigger(
            **({"processingTime": poll_every} if poll_every else {"availableNow": True})
        )
        .foreachBatch(publish_batch)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()

    if name not in warehouse.version.progress:
        # No files have arrived yet. Publish empty tables so that readers can still query them.
        with scratch_scope(warehouse.spark):
            warehouse.publish(
                replace(
                    build_update(empty(warehouse.spark, stream.schema)),
                    progress={name: -1},
                )
            )
