import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from buscadence.ml.evaluation import regression_metrics, round_half_even
from buscadence.sources.tables import create_local_df
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(1.0, 2.0), (3.0, 6.0)], (2, 2.0, math.sqrt(5), 1.0, -4.0)),
        ([(0.0, 0.0), (2.0, 2.0)], (2, 0.0, 0.0, None, 1.0)),
        ([(0.1, 0.1)] * 3, (3, 0.0, 0.0, 0.0, 1.0)),
        ([(0.1, 0.2)] * 3, (3, 0.1, 0.1, 1.0, 0.0)),
    ],
    ids=["ordinary", "zero target", "constant and perfect", "constant and wrong"],
)
def test_regression_metrics(spark, pairs, expected):
    df = create_local_df(spark, pairs, "observed double, predicted double")
    assert_same_rows(
        df.agg(*regression_metrics(col("observed"), col("predicted"))).collect(),
        [expected],
    )


def test_minutes_round_half_to_even(spark):
    seconds_df = create_local_df(spark, [(135.0,), (165.0,)], "s double")
    assert seconds_df.select(round_half_even(col("s") / 60, 1)).collect() == [
        (2.2,),
        (2.8,),
    ]
