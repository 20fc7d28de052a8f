import hashlib
from collections import Counter, defaultdict
from unittest import mock

import pytest
from pyspark.sql.functions import col, length

from buscadence.llm import exact_dedup, queries, queries_sql
from buscadence.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    merge_runs,
)
from tests.llm import corpus
from tests.support import assert_matches_sql, assert_same_rows, final_plan

ROWS = [
    *(
        (number, "The SAME text" if number % 2 else "the same TEXT")
        for number in range(40)
    ),
    (50, "École"),
    (51, "éCOLE"),
    (52, "ÉCOLE"),
    (None, "the same text"),
    *corpus.make_edge_case_rows(),
]


def expected_duplicates(ignore_case, select_id):
    groups = defaultdict(list)
    for doc_id, text in ROWS:
        content = (text or "").encode()
        groups[content.lower() if ignore_case else content].append(doc_id)
    for content, ids in groups.items():
        keep_id = select_id(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        yield from (
            (
                doc_id,
                keep_id,
                len(ids),
                doc_id == keep_id,
                hashlib.sha256(content).digest(),
            )
            for doc_id in ids
        )


@pytest.mark.parametrize(
    "ignore_case, keep, choose, fan_in",
    [(True, "largest", max, 2), (False, "smallest", min, 4)],
)
def test_duplicates_match_reference_implementation(
    spark, ignore_case, keep, choose, fan_in
):
    docs = corpus.with_conflicting_columns(corpus.table(spark, ROWS).repartition(11))
    duplicates = find_exact_duplicates(docs, ignore_case, keep, fan_in).drop(
        "text_hash"
    )
    assert_same_rows(duplicates.collect(), expected_duplicates(ignore_case, choose))


def test_removes_duplicates_and_preserves_columns(spark):
    docs = corpus.with_conflicting_columns(corpus.table(spark, ROWS))
    deduplicated = drop_exact_duplicates(docs)
    rows = deduplicated.collect()
    assert deduplicated.dtypes == docs.dtypes
    assert Counter(row.text or "" for row in rows) == Counter(
        {text or "" for _, text in ROWS}
    )
    corpus.assert_conflicting_columns_preserved(rows)


def test_merge_runs_is_sort_based_with_one_shuffle_per_level(spark):
    entries = spark.range(64).selectExpr(
        "id AS doc_id", "id % 8 AS run", "id % 3 AS digest", "id % 3 AS n_bytes"
    )
    merged = merge_runs(
        entries.withColumn("checksum", col("digest") + 1), 8, "smallest", 2
    )
    plan = final_plan(merged)
    assert plan.count("Exchange hashpartitioning") == 3 and "HashAggregate" not in plan
    assert sorted((row.keep_id, row.group_size) for row in merged.collect()) == [
        (0, 22),
        (1, 21),
        (2, 21),
    ]


def test_hash_collision_raises(spark):
    def length_only_identity(content):
        return [
            length(content).alias(name) for name in ("digest", "n_bytes", "checksum")
        ]

    with mock.patch.object(
        exact_dedup, "_identity", length_only_identity
    ), pytest.raises(RuntimeError, match="more than one"):
        find_exact_duplicates(corpus.table(spark, [(1, "abc"), (2, "xyz")]))


def test_handles_empty_input(spark):
    assert drop_exact_duplicates(corpus.table(spark, [])).collect() == []


def test_query_matches_sql(spark, data_dir):
    assert_matches_sql(
        queries.exact_dedup(spark, data_dir), queries_sql.EXACT_DEDUP, data_dir
    )
