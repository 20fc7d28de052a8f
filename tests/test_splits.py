import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from buscadence.ml import splits
from buscadence.ml.frame import build_feature_frame, report_unusable
from buscadence.queries import bands
from buscadence.sources.gtfs import ROUTE_KEY
from buscadence.sources.tables import create_local_df
from tests import brute_force
from tests.support import assert_same_rows, configured


def routes(spark, rows):
    return create_local_df(spark, rows, "feed_id string, route_id string")


@pytest.mark.parametrize(
    ("n_routes", "fraction", "n_test"),
    [(10, 0.25, 3), (100, 0.07, 7), (20_000, 0.25, 5000)],
)
def test_group_holdout_selects_exact_fraction_of_routes(
    spark, monkeypatch, n_routes, fraction, n_test
):
    monkeypatch.setattr(splits, "_MAX_COLLECTED_GROUPS", 1)
    # The first two routes have the same hash because both keys concatenate to 'a:b:c'.
    rows = [("a:b", "c"), ("a", "b:c"), *(("f", f"é{i}") for i in range(n_routes - 2))]
    actual = (
        splits.group_holdout(
            routes(spark, rows + rows[:5] * 50), ROUTE_KEY, fraction, 42
        )
        .distinct()
        .collect()
    )
    expected = brute_force.with_split(
        pd.DataFrame(rows, columns=list(ROUTE_KEY)), fraction
    )
    assert_same_rows(actual, brute_force.to_tuples(expected, *ROUTE_KEY, "split"))
    assert sum(row.split == "teste" for row in actual) == n_test


def test_raises_when_a_split_or_fold_would_be_empty(spark):
    routes_df = routes(spark, [("f", "1"), ("f", "2"), ("f", "3")])
    for df in (routes_df.limit(1), routes_df.limit(0)):
        with pytest.raises(ValueError, match="one side empty"):
            splits.group_holdout(df, ROUTE_KEY, 0.25, 42)
    with pytest.raises(ValueError, match="between 0 and 1"):
        splits.group_holdout(routes_df, ROUTE_KEY, 1.0, 42)
    with pytest.raises(ValueError, match="3 groups cannot fill 5 folds"):
        splits.group_folds(routes_df, ROUTE_KEY, 5)


def test_fold_assignment_runs_match_sequential_assignment():
    rng = random.Random(5)
    for _ in range(500):
        n_folds = rng.randint(2, 7)
        group_sizes = sorted(
            rng.choices(
                [1, 2, 3, 7, 33, 34, 5000], [9, 9, 9, 9, 9, 9, 1], k=rng.randint(1, 90)
            ),
            reverse=True,
        )
        runs = splits.fold_assignment_runs(Counter(group_sizes).items(), n_folds)
        assigned_folds = [
            cycle[offset % len(cycle)]
            for _, start, stop, cycle in runs
            for offset in range(stop - start)
        ]
        assert assigned_folds == brute_force.assign_balanced_folds(group_sizes, n_folds)


def test_group_folds_match_brute_force_with_skewed_route(spark):
    rows = [("f", "hot")] * 400 + [
        (feed, str(i)) for feed in "fg" for i in range(100) for _ in range(1 + i % 7)
    ]
    expected = brute_force.with_folds(pd.DataFrame(rows, columns=list(ROUTE_KEY)), 4)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_same_rows(
            splits.group_folds(routes(spark, rows), ROUTE_KEY, 4).collect(),
            brute_force.to_tuples(expected, *ROUTE_KEY, "fold"),
        )


def is_within_rank_error(estimate, values, probability, relative_error):
    sorted_values, n = sorted(values), len(values)
    min_rank = max(math.floor((probability - relative_error) * n), 1)
    max_rank = min(math.ceil((probability + relative_error) * n), n)
    return sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]
