"""Run streaming queries with the available-now trigger, so they can be scheduled like batch jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter


def run_available_now(writer: DataStreamWriter, output_dir: str) -> None:
    """Process all available input, resuming from the checkpoint under ``output_dir``, then stop."""
    query = (
        writer.option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_foreach_batch(
    stream_df: DataFrame, process_batch: Callable[[DataFrame], object], output_dir: str
) -> None:
    """Call ``process_batch`` on each micro-batch using :func:`run_available_now`.

    Spark replays the uncommitted batch after a restart, so ``process_batch`` must be idempotent.
    """
    run_available_now(
        stream_df.writeStream.foreachBatch(lambda batch_df, _: process_batch(batch_df)),
        output_dir,
    )
