"""Pipeline that filters, deduplicates, decontaminates and tokenizes raw documents for training.

Each stage takes the Spark session, the output of the previous stage, and the directory of input tables.
All but the last preserve every input column, including extra ones. Empty input produces empty
output; see the operators' docstrings for other edge cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from buscadence.llm import bpe
from buscadence.llm.decontamination import drop_contaminated
from buscadence.llm.documents import text_or_empty
from buscadence.llm.exact_dedup import drop_exact_duplicates
from buscadence.llm.quality import drop_low_quality, fit_quality_model
from buscadence.llm.queries import (
    EXACT_DEDUP_OPTIONS,
    MIN_QUALITY,
    NEAR_DEDUP_OPTIONS,
    load_vocabulary,
)
from buscadence.llm.simhash_dedup import drop_near_duplicates
from buscadence.runtime import new_scratch_path, ensure_min_partitions
from buscadence.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on ``docs`` and drop low-quality documents, including null and blank texts."""
    docs = ensure_min_partitions(docs)
    return drop_low_quality(docs, fit_quality_model(docs), MIN_QUALITY)


def deduplicate_exactly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, ignoring ASCII case and keeping the largest ID. Null text is treated as empty."""
    return drop_exact_duplicates(docs, **EXACT_DEDUP_OPTIONS)


def deduplicate_nearly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each cluster of SimHash near-duplicates. Texts without words form one cluster."""
    return drop_near_duplicates(ensure_min_partitions(docs), **NEAR_DEDUP_OPTIONS)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts never match."""
    return drop_contaminated(
        ensure_min_partitions(docs), read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token IDs, token count and whether decoding is lossless. Null text has no tokens."""
    return bpe.round_trip(
        ensure_min_partitions(docs.select("doc_id", "text")), load_vocabulary()
    ).select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        (col("decoded") == text_or_empty()).alias("lossless"),
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", deduplicate_exactly),
    ("simhash_near_dedup", deduplicate_nearly),
    ("benchmark_decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each output as Parquet to the shared scratch directory."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{scratch_dir}/{name}")
    return docs
