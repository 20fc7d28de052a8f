"""Changes in scheduled headways between consecutive editions of a feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, when

from buscadence.functions.parsing import number, service_seconds
from buscadence.operators.joins import skew_join
from buscadence.operators.ranking import with_previous


def headway_changes(editions: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Return the frequency bands each edition added, removed or changed relative to the feed's previous edition.

    ``editions`` lists the readable archives and ``frequencies`` holds their records. Bands are keyed
    by trip and start time; duplicates resolve to the minimum headway.
    """
    pair_key = ["feed_id", "archive_id", "previous_archive_id"]
    edition_pairs = (
        with_previous(
            editions.select("feed_id", "fetched_at", "archive_id"),
            ["feed_id"],
            ["fetched_at", "archive_id"],
        )
        .select(
            "feed_id",
            "archive_id",
            col("previous.archive_id").alias("previous_archive_id"),
        )
        .dropna()
        .withColumn("edition", explode(array("archive_id", "previous_archive_id")))
    )
    bands = frequencies.select(
        col("archive_id").alias("edition"),
        "trip_id",
        service_seconds(col("start_time")).cast("bigint").alias("start_s"),
        number(col("headway_secs")).alias("headway_s"),
    ).dropna()

    is_new = col("edition") == col("archive_id")
    old_headway = col("old_headway_s")
    new_headway = col("new_headway_s")
    change_type = (
        when(old_headway.isNull(), "added")
        .when(new_headway.isNull(), "removed")
        .otherwise("changed")
    )
    return (
        skew_join(bands, edition_pairs, ["edition"])
        .groupBy(*pair_key, "trip_id", "start_s")
        .agg(
            F.min(when(~is_new, col("headway_s"))).alias("old_headway_s"),
            F.min(when(is_new, col("headway_s"))).alias("new_headway_s"),
        )
        .filter(~old_headway.eqNullSafe(new_headway))
        .select(
            *pair_key,
            "trip_id",
            "start_s",
            change_type.alias("change_type"),
            old_headway,
            new_headway,
        )
    )
