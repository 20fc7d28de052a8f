"""Day-partitioned Parquet tables with idempotent writes for streaming jobs.

An append adds a numbered batch (a ``delivery`` subpartition) to each affected day. Compaction adds one batch with
all of the day's rows, and readers then skip earlier batches. Neither deletes files, so an interruption loses no data.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit

from buscadence.sources import files
from buscadence.sources.tables import create_empty_df

_BATCH_DIR_PATTERN = re.compile(r"delivery=(\d+)-(part|whole)\Z")


@dataclass(frozen=True)
class DayPartitionedTable:
    """A Parquet table at ``path``, partitioned by the date of ``time_column``.

    Rows with a null timestamp go to separate ``undated`` partitions, keyed by the date of ``arrival_column``.
    """

    path: str
    schema: str
    time_column: str
    arrival_column: str | None = None

    def read(self, spark: SparkSession, days: Sequence[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given ``days`` without listing files in other partitions."""
        stored_days = self._stored_days(spark, days)
        folders = [
            folder
            for day in stored_days
            for folder in self._deliveries(spark, day) or [f"{self.path}/day={day}"]
        ]
        if not folders:
            return create_empty_df(spark, self.schema)
        return (
            spark.read.schema(self.schema)
            .option("recursiveFileLookup", True)
            .parquet(*folders)
        )

    def days_of(self, df: DataFrame) -> list[str]:
        return [
            row.day for row in df.select(self._day().alias("day")).distinct().collect()
        ]

    def append_new(
        self, df: DataFrame, key_columns: Sequence[str], days: Sequence[str]
    ) -> None:
        """Deduplicate on ``key_columns`` and append rows with new keys. ``days`` lists the day partitions of ``df``.

        Duplicates always belong to the same day, so only those partitions are scanned, however late a duplicate
        arrives. A retry after a partial write appends the remaining rows.
        """
        existing_keys_df = self.read(df.sparkSession, days).select(*key_columns)
        self._deliver(
            df.dropDuplicates(list(key_columns)).join(
                existing_keys_df, list(key_columns), "left_anti"
            ),
            days,
            "part",
        )

    def compact(
        self,
        spark: SparkSession,
        days: Sequence[str] | None = None,
        min_batches: int = 2,
    ) -> None:
        """Compact each day partition that has at least ``min_batches`` batches. Not safe with concurrent writers."""
        days_to_compact = [
            day
            for day in self._stored_days(spark, days)
            if len(self._deliveries(spark, day)) >= min_batches
        ]
        if days_to_compact:
            self._deliver(self.read(spark, days_to_compact), days_to_compact, "whole")

    def replace_days(self, df: DataFrame) -> None:
        """Overwrite only the day partitions present in ``df``."""
        self._write(df)

    def _stored_days(
        self, spark: SparkSession, requested_days: Sequence[str] | None
    ) -> list[str]:
        days = {
            folder.rpartition("=")[2]
            for folder in files.glob_paths(spark, self.path, "day=*")
        }
        return sorted(
            days if requested_days is None else days.intersection(requested_days)
        )

    def _deliveries(self, spark: SparkSession, day: str) -> list[str]:
        """Return a day's batch directories in write order, starting from its latest compaction."""
        folders = sorted(
            files.glob_paths(spark, self.path, f"day={day}/delivery=*"),
            key=_parse_batch_number,
        )
        return folders[
            max(
                (i for i, folder in enumerate(folders) if folder.endswith("-whole")),
                default=0,
            ) :
        ]

    def _deliver(self, df: DataFrame, days: Sequence[str], batch_type: str) -> None:
        existing_batches = (
            folder for day in days for folder in self._deliveries(df.sparkSession, day)
        )
        batch_number = max(map(_parse_batch_number, existing_batches), default=0) + 1
        self._write(
            df.withColumn("delivery", lit(f"{batch_number}-{batch_type}")), "delivery"
        )

    def _write(self, df: DataFrame, *subpartition_columns: str) -> None:
        # Rebalancing writes a small day partition as one file and splits a large one across tasks. Dynamic partition
        # overwrite stages each attempt separately, so partial output from a failed attempt never reaches the table.
        writer = df.withColumn("day", self._day()).hint("rebalance", "day").write
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, mode="overwrite", partitionBy=["day", *subpartition_columns]
        )

    def _day(self) -> Column:
        columns = self.time_column, self.arrival_column or self.time_column
        event_date, arrival_date = (
            col(name).cast("date").cast("string") for name in columns
        )
        return coalesce(event_date, concat_ws("-", lit("undated"), arrival_date))


def _parse_batch_number(folder: str) -> int:
    match = _BATCH_DIR_PATTERN.search(folder)
    return int(match[1]) if match else 0
