"""Tables maintained incrementally from a stream of fleet polls.

Polls can be duplicated or arrive days late, and none may be lost. A watermark would drop late data, and
streaming state without one would grow unbounded. Instead, each job keeps a day-partitioned ledger table:
a micro-batch appends its new polls to the ledger, and the results for the affected days are recomputed from
it. The cost of a batch depends only on those partitions, and replaying a batch is idempotent.

Each job processes the available input, stops, and returns its output table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from buscadence.functions.labels import hour_start
from buscadence.plans import fleet
from buscadence.runtime import ensure_min_partitions
from buscadence.settings import DEFAULTS
from buscadence.sources.snapshots import POLL_SCHEMA, parse_polls
from buscadence.streaming.day_tables import DayPartitionedTable
from buscadence.streaming.runner import run_foreach_batch

Transform = Callable[[DataFrame], DataFrame]

_BATCHES_PER_COMPACTION = 32
_HISTORY_SCHEMA = (
    f"{POLL_SCHEMA}, snapshot_at timestamp_ntz, readable boolean, vehicles bigint"
)
_TOTALS_SCHEMA = "feed_id string, snapshot_at timestamp_ntz, poll_id bigint, landed_at timestamp_ntz, vehicles bigint"
_HOURLY_SCHEMA = """
    feed_id string, hour_start timestamp_ntz, n_polls bigint,
    min_vehicles bigint, max_vehicles bigint, mean_vehicles double
"""
_POLL_SIGHTINGS_SCHEMA = """
    poll_id bigint, snapshot_at timestamp_ntz, corridor_id bigint, corridor_name string, n_sightings bigint
"""
_SIGHTINGS_SCHEMA = "corridor_id bigint, hour_start timestamp_ntz, corridor_name string, n_sightings bigint"


def get_history_table(output_dir: str) -> DayPartitionedTable:
    """Return the table that :func:`collect_history` writes under ``output_dir``, for reading and compaction."""
    return DayPartitionedTable(
        f"{output_dir}/history", _HISTORY_SCHEMA, "snapshot_at", "landed_at"
    )


def collect_history(polls_df: DataFrame, output_dir: str) -> DataFrame:
    """Append deduplicated polls to the history table, with their raw body, snapshot minute and vehicle count."""
    history_table = get_history_table(output_dir)
    run_foreach_batch(
        polls_df,
        lambda batch_df: _append_new_rows(
            parse_polls(ensure_min_partitions(batch_df)), history_table, ["poll_id"]
        ),
        output_dir,
    )
    return history_table.read(polls_df.sparkSession)


def upsert_snapshots(polls_df: DataFrame, output_dir: str) -> DataFrame:
    """Upsert snapshots keyed by feed and minute, keeping the latest poll for each key."""
    return _maintain_aggregate(
        polls_df,
        output_dir,
        digest=lambda batch_df: parse_polls(batch_df).filter(
            col("snapshot_at").isNotNull()
        ),
        ledger_schema=_TOTALS_SCHEMA,
        ledger_key=["poll_id"],
        summarize=lambda ledger_df: fleet.latest_polls(
            ledger_df, "poll_id", "landed_at", "vehicles"
        ),
        result=DayPartitionedTable(
            f"{output_dir}/snapshots", _TOTALS_SCHEMA, "snapshot_at"
        ),
    )


def track_hourly_fleet(polls_df: DataFrame, output_dir: str) -> DataFrame:
    """Maintain hourly statistics of buses in operation per feed, recomputing hours that receive late polls."""
    return _maintain_aggregate(
        polls_df,
        output_dir,
        digest=lambda batch_df: parse_polls(batch_df).filter(
            col("readable") & col("snapshot_at").isNotNull()
        ),
        ledger_schema=_TOTALS_SCHEMA,
        ledger_key=["poll_id"],
        summarize=fleet.hourly_fleet,
        result=DayPartitionedTable(
            f"{output_dir}/hourly", _HOURLY_SCHEMA, "hour_start"
        ),
    )


def count_corridor_sightings(
    polls_df: DataFrame,
    corridor_stops_df: DataFrame,
    output_dir: str,
    radius_m: float = DEFAULTS.city.corridor_radius_m,
) -> DataFrame:
    """Maintain hourly counts of bus sightings at each corridor's stops, aggregated across all feeds."""

    def aggregate_hourly(ledger_df: DataFrame) -> DataFrame:
        hour = hour_start(col("snapshot_at")).alias("hour_start")
        return ledger_df.groupBy("corridor_id", hour).agg(
            F.max("corridor_name").alias("corridor_name"),
            F.sum("n_sightings").alias("n_sightings"),
        )

    return _maintain_aggregate(
        polls_df,
        output_dir,
        digest=lambda batch_df: fleet.corridor_sightings(
            batch_df, corridor_stops_df, radius_m
        ),
        ledger_schema=_POLL_SIGHTINGS_SCHEMA,
        ledger_key=["poll_id", "corridor_id"],
        summarize=aggregate_hourly,
        result=DayPartitionedTable(
            f"{output_dir}/sightings", _SIGHTINGS_SCHEMA, "hour_start"
        ),
    )


def _maintain_aggregate(
    polls_df: DataFrame,
    output_dir: str,
    *,
    digest: Transform,
    ledger_schema: str,
    ledger_key: Sequence[str],
    summarize: Transform,
    result: DayPartitionedTable,
) -> DataFrame:
    ledger_table = DayPartitionedTable(
        f"{output_dir}/ledger", ledger_schema, "snapshot_at"
    )

    def process_batch(batch_df: DataFrame) -> None:
        if affected_days := _append_new_rows(
            digest(ensure_min_partitions(batch_df)), ledger_table, ledger_key
        ):
            ledger_table.compact(
                batch_df.sparkSession, affected_days, _BATCHES_PER_COMPACTION
            )
            result.replace_days(
                summarize(ledger_table.read(batch_df.sparkSession, affected_days))
            )

    run_foreach_batch(polls_df, process_batch, output_dir)
    return result.read(polls_df.sparkSession)


def _append_new_rows(
    df: DataFrame, table: DayPartitionedTable, key_columns: Sequence[str]
) -> list[str]:
    """Append rows with new keys. Return the days of all input rows, so a replay recomputes the same partitions."""
    df = df.select(StructType.fromDDL(table.schema).fieldNames()).persist()
    try:
        days = table.days_of(df)
        if days:
            table.append_new(df, key_columns, days)
        return days
    finally:
        df.unpersist()
