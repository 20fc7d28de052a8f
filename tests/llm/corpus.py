"""Helpers for building small test corpora. All words and documents are synthetic."""

import random

SCHEMA = "doc_id long, text string"
# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "key",
    "_key",
    "node",
    "digest",
    "row",
    "count",
    "col",
    "_kept",
    "_identity",
    "_score",
    "_cut",
    "a.b",
)

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu za ne lo ri tu".split()
_FUNCTION_WORDS = "a of to in the and is it".split()


def words(seed, n_words):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    ]


def text(seed, n_words):
    return " ".join(words(seed, n_words))


def prose(seed, n_words):
    """Generate sentences with capitalization, periods and function words."""
    rng = random.Random(seed)
    tokens = [
        rng.choice(_FUNCTION_WORDS) if rng.random() < 0.35 else word
        for word in words(f"{seed} prose", n_words)
    ]
    return " ".join(
        " ".join(tokens[start : start + 11]).capitalize() + "."
        for start in range(0, n_words, 11)
    )


def replace_random_words(original, seed, n_edits=1):
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng = random.Random(seed)
    tokens = original.split(" ")
    for index in rng.sample(range(len(tokens)), n_edits):
        tokens[index] = words(rng.random(), 1)[0]
    return " ".join(tokens)


def make_edge_case_rows():
    """Return rows with null, blank and very long texts, special characters, and null, negative or duplicate IDs."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (9004, "One"),
        (9005, "ÉCOLE Straße İstanbul   日本語 😀 \x00 \x1c end"),
        (9006, prose("long", 60_000)),
        (9007, "x" * 100_000),
        (-(2**63), prose("lowest id", 50)),
        (None, prose("no id", 60)),
        (None, prose("no id either", 60)),
        (9008, prose("repeated row", 70)),
        (9008, prose("repeated row", 70)),
        (9009, prose("one id", 80)),
        (9009, prose("two texts", 45)),
    ]


def table(spark, rows, n_partitions=3):
    return spark.createDataFrame(rows, SCHEMA).coalesce(n_partitions)


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def assert_conflicting_columns_preserved(rows):
    assert rows and all(
        row[name] == "extra" for row in rows for name in CONFLICTING_COLUMNS
    )


def label_connected_components(n_nodes, edges):
    """Return the smallest reachable node for each node in ``range(n_nodes)``, using label propagation."""
    labels = list(range(n_nodes))
    edges = list(edges)
    changed = True
    while changed:
        changed = False
        for left, right in edges:
            if labels[left] != labels[right]:
                labels[left] = labels[right] = min(labels[left], labels[right])
                changed = True
    return labels
