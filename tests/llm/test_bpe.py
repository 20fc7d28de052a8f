import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from buscadence.llm import bpe, queries
from buscadence.sources.tables import read_table
from tests.llm import corpus
from tests.support import assert_same_rows

# Synthetic texts that exercise pre-tokenization, merge order and special token handling.
EDGE_CASE_TEXTS = [
    "I'll say it's   they've\n\n\n done 'S 1234567 ²½",
    "aaaaaaaaaaaaaaaaaaaaaaa ================= ........ \t\t\n",
    "<|endoftext|>a <|endoftext|> <|endoftext|><|endoftext| ",
    "a\x1c\x1d b\x85 c 　d ​ é",
    "new letters a࢏'s bꟋ's \U000323b0't",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
    )


def random_text(seed):
    rng = random.Random(seed)
    codepoint_limits = rng.choices([0x80, 0x80, 0x300, 0xD800], k=80)
    return "".join(
        rng.choice([chr(rng.randrange(limit)), " ", "e", "'s"])
        for limit in codepoint_limits
    )


def test_encode_matches_reference_tokenizer_and_round_trips(spark, library):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *map(random_text, range(300))]),
        *corpus.make_edge_case_rows(),
    ]
    docs = corpus.with_conflicting_columns(corpus.table(spark, rows)).selectExpr(
        "*", "0 AS token_ids", "0 AS decoded"
    )
    vocabulary = queries.load_vocabulary()
    results = bpe.decode(bpe.encode(docs, vocabulary), vocabulary).collect()
    assert (
        len(results) == len(rows)
        and bpe.round_trip(docs, vocabulary).collect() == results
    )
    for row in results:
        assert (
            row.token_ids
            == library.encode(row.text or "", add_special_tokens=False).ids
        )
        assert row.decoded == (row.text or "")
    corpus.assert_conflicting_columns_preserved(results)


def test_decode_matches_reference_tokenizer_for_arbitrary_ids(spark, library):
    rng = random.Random(1)
    id_sequences = [
        [rng.randrange(rng.choice([256, 50_300])) for _ in range(20)]
        for _ in range(100)
    ]
    encoded_df = spark.createDataFrame(
        [(ids,) for ids in [*id_sequences, None, [], [None, -5, 64]]],
        "token_ids array<int>",
    )
    decoded = [
        row.decoded
        for row in bpe.decode(encoded_df, queries.load_vocabulary()).collect()
    ]
    assert decoded == [
        *library.decode_batch(id_sequences, skip_special_tokens=False),
        "",
        "",
        "a",
    ]


def test_handles_invalid_utf8_and_empty_input(spark):
    # The byte 0xFF is invalid UTF-8 and simulates corrupt input.
    docs = spark.sql("SELECT CAST(X'61FF' AS string) AS text")
    vocabulary = queries.load_vocabulary()
    assert bpe.decode(bpe.encode(docs, vocabulary), vocabulary).first().decoded == "a�"
    assert (
        bpe.decode(
            bpe.encode(corpus.table(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_query_digests_match_reference_tokenizer(spark, data_dir, library):
    def build_expected_row(row):
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        texts = ",".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)
        return (
            row.doc_id,
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
        )

    documents = read_table(spark, data_dir, "documents").collect()
    assert_same_rows(
        queries.bpe_round_trip(spark, data_dir).collect(),
        map(build_expected_row, documents),
    )
