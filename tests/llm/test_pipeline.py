import pytest

import corpus_pipeline
from tests.llm import corpus

# Synthetic data: a benchmark item, clean documents, and one document for each filtering stage to drop.
BENCHMARK_ITEM = corpus.prose("item", 30)
CLEAN_DOCS = [(number, corpus.prose(number, 120)) for number in range(10, 90)]
DIRTY_DOCS = [
    (1, "BUY!! NOW!! " * 80),
    (2, CLEAN_DOCS[0][1].lower()),
    (3, corpus.prose("near", 3_000)),
    (4, corpus.prose("near", 3_000) + " More."),
    (5, f"{corpus.prose('host', 90)} {BENCHMARK_ITEM}"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(
        [(0, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{path}/benchmark.parquet")
    corpus.table(spark, []).write.parquet(f"{path}/documents.parquet")
    return str(path)


def test_each_stage_drops_expected_documents_and_preserves_schema(
    spark, folder, tmp_path
):
    docs = corpus.with_conflicting_columns(
        corpus.table(spark, [*DIRTY_DOCS, *CLEAN_DOCS, *corpus.make_edge_case_rows()])
    )
    input_dtypes = docs.dtypes
    remaining_ids = {row.doc_id for row in docs.collect()}
    dropped_ids = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        rows = docs.collect()
        assert docs.dtypes == input_dtypes
        corpus.assert_conflicting_columns_preserved(rows)
        dropped_ids.append(remaining_ids - {row.doc_id for row in rows})
        remaining_ids -= dropped_ids[-1]
    assert dropped_ids == [{1, 9001, 9002, 9003}, {2}, {4}, {5}]

    tokenized = corpus_pipeline.tokenize(spark, docs, folder).collect()
    assert len(tokenized) == len(rows) and all(
        row.lossless and row.n_tokens == len(row.token_ids) for row in tokenized
    )
    assert [
        sum(row.doc_id == doc_id for row in tokenized) for doc_id in (9008, 9009, None)
    ] == [1, 2, 2]


def test_handles_empty_input(spark, folder):
    assert corpus_pipeline.run(spark, folder).collect() == []


def test_sample_corpus(spark, tiny_dir):
    documents = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    rows = corpus_pipeline.run(spark, tiny_dir).join(documents, "doc_id").collect()
    assert (
        0.6 * documents.count()
        < len(rows)
        == len({row.text.lower() for row in rows})
        < documents.count()
    )
    assert all(row.lossless for row in rows)
