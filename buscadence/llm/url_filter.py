"""URL allowlist and blocklist filtering, implemented as a join on hashed host suffixes and path prefixes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    conv,
    explode,
    get,
    left,
    length,
    lit,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    unhex,
)

from buscadence.llm.documents import lower_ascii, text_or_empty
from buscadence.operators.joins import broadcast_if_few, skew_join
from buscadence.runtime import materialize_with_metrics

RULE_SCHEMA = "verdict string, host string, path string"

_VERDICTS = ("allow", "block")
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Add the ``host``, ``path``, best matching ``rule`` and ``verdict`` for each ``url``.

    The host extends from the first ``://`` to ``/``, ``?`` or ``#`` and is ASCII-lowercased; the path continues
    to ``?`` or ``#``. A row of ``rules`` (``verdict``, ``host``, ``path``) matches its host and all subdomains
    when its path is a prefix of the URL path. The longest matching rule takes precedence, with ties broken by
    longer host, then block over allow. If no rule matches, ``rule`` is null and the verdict is ``default``.

    A URL that is null or lacks ``://`` has an empty host and path. A rule without a path matches every path;
    rules without a host or a valid verdict are ignored. Duplicate pages are preserved, rules are
    deduplicated, and either table may be empty.
    """
    if default not in _VERDICTS or not 1 <= prefix_bytes <= 7:
        raise ValueError(
            "default must be 'allow' or 'block', and prefix_bytes from 1 to 7"
        )
    host, path = (
        regexp_extract(text_or_empty("url"), _HOST_AND_PATH, group_index)
        for group_index in (1, 2)
    )
    parsed = pages.withColumns({"host": lower_ascii(host), "path": path})
    best_rules = _best_matching_rules(
        parsed.select("host", "path").distinct(), rules, prefix_bytes
    )
    rows = parsed.drop("rule", "verdict").select(
        struct("*").alias("row"), "host", "path"
    )
    return skew_join(rows, best_rules, ["host", "path"], "left").select(
        "row.*",
        "winner.rule",
        coalesce("winner.verdict", lit(default)).alias("verdict"),
    )


def _best_matching_rules(
    urls: DataFrame, rules: DataFrame, prefix_bytes: int
) -> DataFrame:
    # Safe to collect: the number of distinct lengths is roughly bounded by the square root of the rules' total size.
    rules, n_rules, label_counts, path_lengths = materialize_with_metrics(
        _hashed_rules(rules), collect_set("n_labels"), collect_set("path_length")
    )
    hash_prefix = (
        conv(F.hex(substring("digest", 1, prefix_bytes)), 16, 10)
        .cast("long")
        .alias("hash_prefix")
    )
    rule_index = rules.groupBy(hash_prefix).agg(
        collect_list(struct("digest", "verdict")).alias("candidates")
    )

    expressions = _lookup_expressions(
        urls, sorted(label_counts), sorted(path_lengths)
    ).select("*", hash_prefix)
    prefix_hits = skew_join(
        expressions, broadcast_if_few(rule_index, n_rules), ["hash_prefix"]
    )
    digest_match = get(
        F.filter("candidates", lambda rule: rule["digest"] == col("digest")), 0
    )
    matches = prefix_hits.withColumn("verdict", digest_match["verdict"]).dropna(
        subset=["verdict"]
    )

    rule = concat("suffix", "prefix")
    precedence = struct(length(rule), length("suffix"), rule.alias("rule"), "verdict")
    return matches.groupBy("host", "path").agg(F.max(precedence).alias("winner"))


def _hashed_rules(rules: DataFrame) -> DataFrame:
    """Hash rules into one fixed-width row per host and path. On conflict, ``max`` selects block over allow."""
    host = lower_ascii(text_or_empty("host"))
    path = text_or_empty("path")
    return (
        rules.filter((host != "") & col("verdict").isin(*_VERDICTS))
        .groupBy(
            _digest(host, path).alias("digest"),
            size(split(host, r"\.")).alias("n_labels"),
            length(path).alias("path_length"),
        )
        .agg(F.max("verdict").alias("verdict"))
    )


def _lookup_expressions(
    urls: DataFrame, label_counts: list[int], path_lengths: list[int]
) -> DataFrame:
    """Explode each URL into all host suffix and path prefix combinations, at the lengths used by the rules."""
    host, path = col("host"), col("path")
    suffixes = transform(
        _int_array_literal(label_counts),
        lambda n: call_function("substring_index", host, lit("."), -n),
    )
    prefixes = transform(_int_array_literal(path_lengths), lambda n: left(path, n))
    return (
        urls.withColumn("suffix", explode(array_distinct(suffixes)))
        .withColumn("prefix", explode(array_distinct(prefixes)))
        .withColumn("digest", _digest(col("suffix"), col("prefix")))
    )


def _digest(host: Column, path: Column) -> Column:
    # "?" cannot appear in a URL's host or path, so it is an unambiguous delimiter.
    return unhex(sha2(concat(host, lit("?"), path), 256))


def _int_array_literal(values: list[int]) -> Column:
    return lit(values).cast("array<int>")
