"""Spark utilities for session setup, shared scratch space, checkpointing, partitioning and concurrent jobs."""

from __future__ import annotations

import atexit
import math
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

Item = TypeVar("Item")
Result = TypeVar("Result")

# Target number of narrow rows per sort or aggregation task.
ROWS_PER_TASK = 750_000

_SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # The scheduler allocates a full block per submitted stage, and tuning tree models runs tens of thousands of stages.
    "spark.broadcast.blockSize": "512k",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
_CHECKPOINT_SETUP_LOCK = threading.Lock()
_HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"
# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
_MAX_JIT_METHOD_BYTES = 8000


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("buscadence").config(
        map={**_SESSION_DEFAULTS, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder that lasts as long as the process.
    """
    sc = spark.sparkContext
    with _CHECKPOINT_SETUP_LOCK:
        shared_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if shared_dir is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            shared_dir = tempfile.mkdtemp(prefix="buscadence-")
            atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so that executor loss cannot change the result."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(rows: DataFrame, *aggregates: Column) -> tuple[Any, ...]:
    """Call :func:`materialize` and return the DataFrame, its row count and the values of any ``aggregates``.

    The metrics are collected with an ``Observation`` during checkpointing, which avoids a second job.
    """
    observation = Observation()
    metrics = [
        metric.alias(str(i)) for i, metric in enumerate([count("*"), *aggregates])
    ]
    checkpointed_df = materialize(rows.observe(observation, *metrics))
    values = observation.get
    return checkpointed_df, *(values[str(i)] for i in range(len(metrics)))


@contextmanager
def short_methods(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit whole-stage codegen to methods small enough to JIT-compile. Results are unaffected.

    Feature encoding generates a method above the JIT limit, which runs several times slower. A limit
    already set on the session is left unchanged.
    """
    if spark.conf.get(_HUGE_METHOD_LIMIT_KEY, None) is not None:
        yield
        return
    spark.conf.set(_HUGE_METHOD_LIMIT_KEY, _MAX_JIT_METHOD_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(_HUGE_METHOD_LIMIT_KEY)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Ensure ``df`` has at least one partition per core before expensive per-row work.

    Large inputs already have enough partitions and are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def compute_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return the partition count: one per core, or more if partitions would exceed :data:`ROWS_PER_TASK` rows."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(n_rows / ROWS_PER_TASK))


def repartition_by_row_count(
    rows: DataFrame, keys: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition for an estimated ``n_rows`` rows before aggregating by ``keys``. Small inputs are returned unchanged.

    Spark sizes tasks by compressed bytes, and a timetable row compresses to under ten bytes. Rows with the same
    keys are kept together only per source partition, so a hot key is still reduced by many tasks.
    """
    n_partitions = compute_num_partitions(rows.sparkSession, n_rows)
    if n_partitions == rows.sparkSession.sparkContext.defaultParallelism:
        return rows
    return (
        rows.withColumn("_lot", F.hash(spark_partition_id(), *keys))
        .repartition(n_partitions, "_lot")
        .drop("_lot")
    )


def count_row_occurrences(rows: DataFrame, n_rows: int) -> DataFrame:
    """Return each distinct row with its occurrence count in column ``n``.

    Partitions are sized from the ``n_rows`` estimate, so tasks stay small even at high cardinality. Large inputs
    are pre-aggregated per source partition, so a hot key is not processed by a single task.
    """
    n_partitions = compute_num_partitions(rows.sparkSession, n_rows)
    keys = rows.columns
    if n_partitions == rows.sparkSession.sparkContext.defaultParallelism:
        return rows.groupBy(*keys).agg(count("*").alias("n"))
    salted_df = rows.withColumn("_source", spark_partition_id()).repartition(
        n_partitions, "_source", *keys
    )
    partial_counts = salted_df.groupBy("_source", *keys).agg(count("*").alias("n"))
    return (
        partial_counts.repartition(n_partitions, *keys)
        .groupBy(*keys)
        .agg(F.sum("n").alias("n"))
    )


def sum_in_bounded_partitions(
    rows: DataFrame, keys: Sequence[str], sum_columns: Sequence[str], n_rows: int
) -> DataFrame:
    """Sum ``sum_columns`` grouped by all other columns, before a downstream aggregation by ``keys``.

    As in :func:`count_row_occurrences`, partitions are sized from the ``n_rows`` estimate to keep tasks small,
    and hot keys are pre-aggregated across many tasks.
    """
    n_partitions = compute_num_partitions(rows.sparkSession, n_rows)
    group_columns = [name for name in rows.columns if name not in sum_columns]
    sums = [F.sum(name).alias(name) for name in sum_columns]
    if n_partitions > rows.sparkSession.sparkContext.defaultParallelism:
        salted_df = rows.withColumn("_source", spark_partition_id()).repartition(
            n_partitions, "_source", *keys
        )
        rows = (
            salted_df.groupBy("_source", *group_columns)
            .agg(*sums)
            .repartition(n_partitions, *keys)
        )
    return rows.groupBy(*group_columns).agg(*sums)


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Apply ``func`` to ``items`` in a thread pool to run independent Spark jobs concurrently, preserving result order."""
    with ThreadPoolExecutor(max(1, max_workers)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent ``steps`` with :func:`map_concurrently` and return their results in order."""
    return map_concurrently(spark, lambda step: step(), steps)
