"""Incremental refresh of the timetable tables and the service table as feeds are republished."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from buscadence.jobs.extract import select_archives, warn_of_gaps
from buscadence.operators.joins import broadcast_if_few, skew_join
from buscadence.plans.service import SERVICE_SCHEMA, service_table
from buscadence.runtime import (
    materialize,
    materialize_with_metrics,
    ensure_min_partitions,
)
from buscadence.settings import DEFAULTS, City
from buscadence.sources import archives as zips
from buscadence.sources.editions import (
    LEDGER,
    LEDGER_COLUMNS,
    EditionStore,
    newest_per_feed,
)
from buscadence.sources.gtfs import Timetables

_SERVICE = "service"


def merge_editions(archives: DataFrame, folder: str) -> EditionStore:
    """Upsert the latest readable edition of each feed into the tables under ``folder``.

    An edition replaces all rows of its feed, even in member tables missing from its archive. Only editions
    newer than the stored one are opened, and only the latest valid one per feed is parsed and written.
    Other feeds are unchanged. The merge is idempotent and independent of how archives are batched.
    """
    store = EditionStore(archives.sparkSession, folder)
    candidates = (
        select_archives(archives, _filter_newer_editions(archives, store))
        if store.loads
        else ensure_min_partitions(archives)
    )
    if candidates is None:
        return store

    validation_results = materialize(zips.verdicts(zips.unpack(candidates, members=())))
    rows = validation_results.filter(col("problem").isNotNull()).withColumn(
        "table", lit(LEDGER)
    )
    latest_valid = select_archives(
        archives, newest_per_feed(validation_results.filter(col("problem").isNull()))
    )
    if latest_valid is not None:
        rows = zips.records(zips.unpack(latest_valid)).unionByName(
            rows, allowMissingColumns=True
        )
    store = store.commit(rows)
    warn_of_gaps(store)
    return store


def backfill_editions(archives: DataFrame, folder: str, runs: int) -> EditionStore:
    """Backfill archives in arrival order, split into ``runs`` equal id ranges that are committed separately."""
    store = EditionStore(archives.sparkSession, folder)
    min_id, max_id = archives.agg(F.min("archive_id"), F.max("archive_id")).first()
    if min_id is not None:
        range_size = (max_id - min_id) // runs + 1
        for start_id in range(min_id, max_id + 1, range_size):
            batch = archives.filter(
                col("archive_id").between(
                    start_id, min(start_id + range_size - 1, max_id)
                )
            )
            store = merge_editions(batch, folder)
    return store


def refresh_service_table(
    feed_store: EditionStore,
    corridor_stops: DataFrame | None,
    folder: str,
    city: City = DEFAULTS.city,
) -> EditionStore:
    """Rebuild the feeds that are missing or stale in the service table under ``folder``.

    Pending work is derived from stored state, so the next call catches up after an interruption.
    """
    store = EditionStore(feed_store.spark, folder)
    pending_editions = feed_store.editions.join(
        store.editions, "archive_id", "left_anti"
    )
    changed, n_changed, first_load = materialize_with_metrics(
        pending_editions, F.min("load")
    )
    if n_changed == 0:
        return store

    ids = broadcast_if_few(changed.select("archive_id"), n_changed)
    timetables = Timetables(
        lambda name: feed_store.member(name, first_load).join(
            ids, "archive_id", "left_semi"
        )
    )
    rebuilt = service_table(timetables, corridor_stops, city)
    bands = skew_join(
        rebuilt, changed.select("feed_id", "archive_id"), ["feed_id"], "left"
    )
    ledger = changed.select(lit(LEDGER).alias("table"), *LEDGER_COLUMNS)
    return store.commit(
        bands.withColumn("table", lit(_SERVICE)).unionByName(
            ledger, allowMissingColumns=True
        )
    )


def stored_service_table(store: EditionStore) -> DataFrame:
    """Read the service table maintained by :func:`refresh_service_table`, with each row's source ``archive_id``."""
    return store.table(_SERVICE, f"archive_id bigint, {SERVICE_SCHEMA}")


def _filter_newer_editions(archives: DataFrame, store: EditionStore) -> DataFrame:
    version = struct("fetched_at", "archive_id")
    candidates = archives.drop("content").join(
        store.set_aside, "archive_id", "left_anti"
    )
    joined = skew_join(
        candidates,
        store.editions.select("feed_id", version.alias("stored")),
        ["feed_id"],
        "left",
    )
    return joined.filter(col("stored").isNull() | (version > col("stored")))
