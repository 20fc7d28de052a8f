"""Queries that run each corpus operator with production settings on the full tables in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    substring_index,
    trim,
)

from buscadence.llm import bpe, warc
from buscadence.llm.decontamination import find_contamination
from buscadence.llm.exact_dedup import find_exact_duplicates
from buscadence.llm.language_id import fit_language_model, identify_language
from buscadence.llm.line_dedup import remove_repeated_lines
from buscadence.llm.quality import fit_quality_model, score_quality
from buscadence.llm.simhash_dedup import find_near_duplicates
from buscadence.llm.substring_dedup import remove_repeated_substrings
from buscadence.llm.url_filter import RULE_SCHEMA, apply_url_rules
from buscadence.runtime import new_scratch_path, ensure_min_partitions
from buscadence.sources.tables import create_local_df, read_table

VOCABULARY_FILE = "byte_bpe_50k.json"
MIN_QUALITY = 0.5
EXACT_DEDUP_OPTIONS = {"ignore_case": True, "keep": "largest"}
NEAR_DEDUP_OPTIONS = {"shingle_words": 3, "radius": 3}
MIN_REPEAT_WORDS = 35
# URL filter rules as (verdict, host, path).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, maximum similarity and matching benchmark items."""
    contamination = find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        coalesce(array_max("leaks.similarity"), lit(0.0)).alias("similarity"),
        "leaks",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    return bpe.round_trip(_read_documents(spark, data_dir), load_vocabulary()).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the retained (largest) id in its exact-duplicate group, ignoring ASCII case."""
    duplicates = find_exact_duplicates(
        read_table(spark, data_dir, "documents"), **EXACT_DEDUP_OPTIONS
    )
    return duplicates.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate cluster."""
    fingerprint = lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    clusters = find_near_duplicates(
        _read_documents(spark, data_dir), **NEAR_DEDUP_OPTIONS
    )
    return clusters.select("doc_id", fingerprint, "component_id", "kept")


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the corpus's weak labels and return each document's score and ``kept`` flag."""
    docs = _read_documents(spark, data_dir)
    scored = score_quality(docs, fit_quality_model(docs))
    return scored.select(
        "doc_id", "quality_score", (col("quality_score") >= MIN_QUALITY).alias("kept")
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier corpus lines, returning each document's removed lines and text."""
    cleaned = remove_repeated_lines(_read_documents(spark, data_dir))
    return cleaned.select("doc_id", "n_lines", "n_removed", "removed_lines", "text")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in repeated passages and hash the remaining words, joined by single spaces."""
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    cleaned = remove_repeated_substrings(
        _read_documents(spark, data_dir), MIN_REPEAT_WORDS
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, best matching rule and verdict. Unmatched pages are allowed."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, create_local_df(spark, URL_RULES, RULE_SCHEMA)).drop(
        "url"
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives and read back each page's payload size, payload digest and record type."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_pages(read_table(spark, data_dir, "pages"), archive_dir)
    digest = substring_index("payload_digest", ":", -1).alias("payload_digest")
    index = warc.page_index(warc.read_records(spark, archive_dir))
    return index.select("page_id", "payload_bytes", digest, "record_type", "refers_to")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and probability. A third are held out of training by id hash."""
    docs = ensure_min_partitions(
        read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    )
    docs = docs.withColumn(
        "held_out", (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def load_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the production vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return bpe.Vocabulary.from_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
