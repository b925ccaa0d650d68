"""Run a streaming query until all available data has been processed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def process_available_batches(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    output_dir: str,
    output_mode: str = "append",
) -> None:
    """Call ``process_batch`` on each micro-batch of data that has arrived since the last run, then return.

    Progress is checkpointed in ``checkpoint/``. An interrupted micro-batch is replayed on restart, so
    ``process_batch`` must be idempotent.
    """
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{output_dir}/checkpoint"
    )
    query = (
        writer.foreachBatch(lambda batch_df, _: process_batch(batch_df))
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
