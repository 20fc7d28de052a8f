import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, when, xxhash64

from buscadence.operators import ranking
from buscadence.operators.joins import skew_join
from buscadence.operators.quantiles import ValueCounts
from buscadence.operators.spatial import nearest_within_radius
from buscadence.sources.tables import create_local_df
from tests.support import assert_same_rows, configured, final_plan


def haversine_m(lat1, lon1, lat2, lon2):
    phi1 = math.radians(lat1)
    phi2 = math.radians(lat2)
    delta_lon = math.radians(lon2) - math.radians(lon1)
    haversine = (
        math.sin((phi2 - phi1) / 2) ** 2
        + math.cos(phi1) * math.cos(phi2) * math.sin(delta_lon / 2) ** 2
    )
    return 2 * 6371_000 * math.asin(math.sqrt(haversine))


def random_positions(rng, n):
    """Yield ``n`` random (lat, lon) pairs near a city, the antimeridian, the origin or the North Pole."""
    for _ in range(n):
        lat, lon = rng.choice(
            [
                (-23.55, -46.63),
                (10.0, 180.0),
                (0.0, 0.0),
                (89.996, rng.uniform(-180, 180)),
            ]
        )
        yield lat + rng.uniform(-0.004, 0.004), (
            lon + rng.uniform(-0.004, 0.004) + 180
        ) % 360 - 180


@pytest.mark.parametrize(
    "max_broadcast_sites", [1000, 0], ids=["broadcast", "shuffled"]
)
@pytest.mark.parametrize("radius_m", [0, 120])
def test_nearest_within_radius_matches_brute_force(
    spark, radius_m, max_broadcast_sites
):
    rng = random.Random(1)
    site_coords = list(random_positions(rng, 80))
    sites = [
        (*coords, site_id)
        for site_id, coords in enumerate(site_coords + site_coords[:10])
    ]
    points = [*random_positions(rng, 400), *site_coords[:20], *site_coords[:5]]
    expected = [(None, 1.0, None)]
    for point in points:
        distance, nearest_id = min(
            (haversine_m(*point, lat, lon), site_id) for lat, lon, site_id in sites
        )
        expected.append((*point, nearest_id if distance <= radius_m else None))

    matched_df = nearest_within_radius(
        create_local_df(spark, [*points, (None, 1.0)], "lat double, lon double"),
        create_local_df(
            spark,
            [*sites, (math.nan, 0.0, -1), (0.0, None, -2)],
            "lat double, lon double, no int",
        ),
        radius_m,
        max_broadcast_sites=max_broadcast_sites,
    )
    assert_same_rows(matched_df.select("lat", "lon", "nearest.no").collect(), expected)
    assert "NestedLoop" not in final_plan(matched_df)


@pytest.mark.parametrize(
    "max_broadcast_sites", [1000, 0], ids=["broadcast", "shuffled"]
)
def test_nearest_within_radius_respects_join_keys(spark, max_broadcast_sites):
    points_df = create_local_df(
        spark,
        [("a", 1.0, 1.0), ("b", 1.0, 1.0), ("c", 1.0, 1.0)],
        "key string, lat double, lon double",
    )
    sites_df = create_local_df(
        spark,
        [("a", 1.0, 1.0005), ("b", 1.0, 1.0)],
        "key string, lat double, lon double",
    )
    matched_df = nearest_within_radius(
        points_df, sites_df, 100, keys=["key"], max_broadcast_sites=max_broadcast_sites
    )
    assert_same_rows(
        matched_df.select("key", "nearest.lon").collect(),
        [("a", 1.0005), ("b", 1.0), ("c", None)],
    )


@pytest.mark.parametrize("max_values", [10_000, 40], ids=["direct", "narrowed"])
def test_quantiles_are_exact(spark, max_values):
    rng = np.random.default_rng(2)
    groups = {
        "heavy tail": [*np.exp(rng.normal(0, 40, 3000)), 1e300],
        "ties": [*rng.integers(0, 200, 2000), *[77] * 1500],
        None: list(1 + rng.random(1000) * 1e-12),
        "few": [1, 2, 3, 10],
        "one": [5],
    }
    rows = [
        (key, float(value)) for key, values in groups.items() for value in values
    ] + [("few", None), ("none", None)]
    counts = ValueCounts.of(
        create_local_df(spark, rows, "key string, x double"), ["key"], col("x")
    )
    probabilities = [0.0, 0.25, 0.5, 1.0]
    expected = [
        (key, len(values), list(np.quantile(values, probabilities)))
        for key, values in groups.items()
    ]
    assert_same_rows(
        counts.quantiles(probabilities, max_values).collect(), expected, 1e-15
    )


def test_skew_join_splits_hot_key_when_joined_to_aggregate(spark):
    facts_df = spark.range(60_000, numPartitions=8).select(
        when(col("id") % 2 == 0, 0).otherwise(col("id")).alias("key"),
        xxhash64("id").alias("payload"),
    )
    low_threshold_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    with configured(spark, low_threshold_conf):
        counts_df = facts_df.groupBy("key").count()
        assert "skew=true" not in final_plan(facts_df.join(counts_df, "key", "left"))
        assert "skew=true" in final_plan(
            skew_join(facts_df, counts_df, ["key"], "left")
        )


@pytest.fixture
def several_partitions(spark):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.mark.usefixtures("several_partitions")
def test_positions_and_previous_rows_are_correct_across_partitions(spark):
    groups = {
        "hot": random.Random(3).sample(range(1000), 300),
        "lone": [5],
        "pair": [9, 1],
    }
    df = create_local_df(
        spark, [(key, x) for key, xs in groups.items() for x in xs], "key string, x int"
    )
    sorted_groups = {key: sorted(xs) for key, xs in groups.items()}

    positions_df = ranking.with_group_position(df, ["key"], ["x"])
    assert_same_rows(
        positions_df.collect(),
        [
            (k, x, i, len(xs))
            for k, xs in sorted_groups.items()
            for i, x in enumerate(xs)
        ],
    )
    previous_df = ranking.with_previous(df, ["key"], ["x"]).select(
        "key", "x", "previous.x"
    )
    assert_same_rows(
        previous_df.collect(),
        [
            (k, *pair)
            for k, xs in sorted_groups.items()
            for pair in zip(xs, [None, *xs[:-1]], strict=True)
        ],
    )
    assert ranking.with_position(df.filter("x < 0"), ["x"]).collect() == []


def test_duplicate_index_is_contiguous_across_blocks(spark):
    values = [None] * 3 + ["once"] + ["hot"] * 9000
    indexed_df = ranking.with_duplicate_index(
        create_local_df(spark, [(value,) for value in values], "x string")
    )
    assert_same_rows(
        indexed_df.collect(),
        [(x, i) for x, n in Counter(values).items() for i in range(n)],
    )


def test_top_k_per_group_is_limited_before_the_shuffle(spark):
    df = spark.range(100, numPartitions=4).withColumn("key", col("id") < 99)
    top_k_df = ranking.top_k_per_group(df, ["key"], [desc("id")], 2)
    assert_same_rows(top_k_df.collect(), [(98, True, 1), (97, True, 2), (99, False, 1)])
    assert "row_number(), 2, Partial" in final_plan(top_k_df)
