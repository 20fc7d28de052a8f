import random

import pytest

from buscadence.llm.components import EDGE_SCHEMA, connected_components
from tests.llm import corpus
from tests.support import assert_same_rows


@pytest.mark.parametrize("links_per_task", [150, 10_000])
def test_finds_components_in_path_star_and_random_graphs(spark, links_per_task):
    rng = random.Random(5)
    path = rng.sample(range(200), 200)
    edges = [
        *zip(path, path[1:], strict=False),
        *((499, leaf) for leaf in range(200, 499)),
        *((rng.randrange(500, 900), rng.randrange(500, 900)) for _ in range(200)),
        (900, 900),
        (499, 200),
    ]
    rng.shuffle(edges)
    roots_df = connected_components(
        spark.createDataFrame(edges, EDGE_SCHEMA), links_per_task
    )
    expected = [
        (node, root)
        for node, root in enumerate(corpus.label_connected_components(901, edges))
        if node != root
    ]
    assert_same_rows(roots_df.collect(), expected)


def test_empty_edge_list_returns_no_rows(spark):
    assert connected_components(spark.createDataFrame([], EDGE_SCHEMA)).collect() == []
