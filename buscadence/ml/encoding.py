"""Fitted preprocessing: median imputation, standardization and one-hot encoding with pooled rare levels.

All statistics are derived from per-feature value counts, computed in one pass over the training data.
The result is a few built-in Spark ML stages, so a saved model does not depend on this module for scoring.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import CountVectorizerModel, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    least,
    lit,
    sqrt,
    when,
)

from buscadence.functions import sql_text as sql
from buscadence.operators.joins import broadcast_if_few, skew_join
from buscadence.operators.quantiles import ValueCounts
from buscadence.operators.ranking import with_group_position
from buscadence.runtime import materialize, materialize_with_metrics
from buscadence.settings import FeatureSpec

# Placeholder level for missing categorical values.
UNKNOWN_LEVEL = "desconhecido"
# Output column for the encoded feature vector.
FEATURES_COL = "_vector"
# Sentinel ID for the encoding fitted on all folds.
ALL_FOLDS = -1

# Unpooled levels are stored in the model, which has to fit in memory.
_MAX_TERMS = 1_000_000
# Accuracy for percentile_approx; the relative rank error is 1 / accuracy.
_MEDIAN_ACCURACY = 10_000
# Each slot pair adds a column to the query plan, so larger vocabularies use a single sparse vector.
_MAX_PAIRED_SLOTS = 1_000


class NumericScale(NamedTuple):
    """Imputation and scaling statistics for a numeric feature. ``sd`` is 1 for a constant feature."""

    median: float
    mean: float
    sd: float


class Vocabulary(NamedTuple):
    """A categorical feature's frequent levels in slot order, and whether rare levels share an extra slot."""

    levels: tuple[str, ...]
    has_pool: bool

    @property
    def width(self) -> int:
        return len(self.levels) + self.has_pool


class Term(NamedTuple):
    """One element of the encoded vector."""

    feature: str
    level: str | None = None
    pooled: bool = False

    @property
    def name(self) -> str:
        if self.pooled:
            return f"{self.feature} (pooled)"
        return self.feature if self.level is None else f"{self.feature}={self.level}"


@dataclass(frozen=True)
class Encoding:
    """Preprocessing fitted on ``n_rows`` training rows. Applies to raw rows, with or without a target."""

    scales: Mapping[str, NumericScale]
    vocabularies: Mapping[str, Vocabulary]
    n_rows: int
    in_pairs: bool = False

    def imputed(self) -> list[Column]:
        """Return the numeric features with missing and non-finite values replaced by the training median."""
        return [F.expr(self._imputed_sql(name)).alias(name) for name in self.scales]

    def standardized(self) -> list[Column]:
        """Return the imputed features, centered and divided by their population standard deviation."""
        return [
            F.expr(self._standardized_sql(name)).alias(name) for name in self.scales
        ]

    def slots(self) -> list[Column]:
        """Return, per categorical feature, the index in :meth:`terms` of a training row's active indicator."""
        columns, offset = [], len(self.scales)
        for name, vocabulary in self.vocabularies.items():
            level_slots = {
                level: slot for slot, level in enumerate(vocabulary.levels, offset)
            }
            columns.append(
                F.expr(
                    sql.lookup(_level_sql(name), level_slots, offset + len(level_slots))
                ).cast("int")
            )
            offset += vocabulary.width
        return columns

    def one_hot(self, df: DataFrame) -> DataFrame:
        """Replace each categorical column with a one-hot array. Unseen levels use the pooled slot, if any."""
        encoded_df = Encoding({}, self.vocabularies, self.n_rows).transform(df)
        slices, start = {}, 1
        for name, vocabulary in self.vocabularies.items():
            slices[name] = F.slice("_indicators", start, vocabulary.width)
            start += vocabulary.width
        indicators = vector_to_array(col(FEATURES_COL)).cast("array<int>")
        return (
            encoded_df.withColumn("_indicators", indicators)
            .withColumns(slices)
            .select(*df.columns)
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add :data:`FEATURES_COL`. Its layout matches :meth:`terms` unless the encoding is :meth:`paired`."""
        return PipelineModel(self.stages).transform(df).drop(*self.helper_columns)

    def terms(self) -> list[Term]:
        """Return the numeric terms, then each categorical feature's frequent levels and pooled term, if any."""
        terms = [Term(name) for name in self.scales]
        for name, vocabulary in self.vocabularies.items():
            terms += [Term(name, level) for level in vocabulary.levels]
            terms += [Term(name, pooled=True)] * vocabulary.has_pool
        return terms

    def unscaled(self) -> Encoding:
        """Return a copy with the same imputation and slots, but without standardization."""
        return replace(
            self,
            scales={
                name: NumericScale(scale.median, 0.0, 1.0)
                for name, scale in self.scales.items()
            },
        )

    def paired(self) -> Encoding:
        """Return a copy for tree models that packs two one-hot slots of a feature into each vector element.

        The element is negative for the first slot, positive for the second and otherwise 0. The slots are mutually
        exclusive, so the element's two thresholds give exactly the same one-vs-rest splits as separate slots.
        """
        return replace(
            self, in_pairs=0 < len(self.terms()) - len(self.scales) <= _MAX_PAIRED_SLOTS
        )

    def linear_sql(self, intercept: float, weights: Mapping[Term, float]) -> str:
        """Build a SQL expression over the raw columns for ``intercept`` plus the weighted terms."""
        parts = [sql.double(intercept)]
        for name, scale in self.scales.items():
            slope = weights[Term(name)] / scale.sd
            parts.append(
                f"{sql.double(slope)} * ({self._imputed_sql(name)} - {sql.double(scale.mean)})"
            )
        for name, vocabulary in self.vocabularies.items():
            level_weights = {
                level: weights[Term(name, level)] for level in vocabulary.levels
            }
            parts.append(
                sql.lookup(
                    _level_sql(name),
                    level_weights,
                    weights.get(Term(name, pooled=True), 0.0),
                )
            )
        return " + ".join(parts)

    @cached_property
    def stages(self) -> list[Transformer]:
        """Spark ML stages that add :data:`FEATURES_COL` and :attr:`helper_columns`.

        Each categorical value is mapped to a token for its slot, and one vectorizer turns all the tokens
        into a sparse vector, so the cost per row does not grow with the vocabulary size.
        """
        numeric_exprs = [
            f"{self._standardized_sql(name)} AS _number_{i}"
            for i, name in enumerate(self.scales)
        ]
        input_cols = [f"_number_{i}" for i in range(len(numeric_exprs))]
        if self.in_pairs:
            indices = ", ".join(
                f"{self._place_sql(name)} AS _place_{i}"
                for i, name in enumerate(self.vocabularies)
            )
            projection = ", ".join(
                [
                    *numeric_exprs,
                    *(f"{pair} AS {name}" for name, pair in self._pairs_sql.items()),
                ]
            )
            sql_stage = SQLTransformer(
                statement=f"SELECT *, {projection} FROM (SELECT *, {indices} FROM __THIS__)"
            )
            return [
                sql_stage,
                VectorAssembler(
                    inputCols=[*input_cols, *self._pairs_sql], outputCol=FEATURES_COL
                ),
            ]
        tokens = ", ".join(map(self._token_sql, self.vocabularies))
        projection = ", ".join([*numeric_exprs, f"array({tokens}) AS _tokens"])
        stages: list[Transformer] = [
            SQLTransformer(statement=f"SELECT *, {projection} FROM __THIS__")
        ]
        if self.vocabularies:
            slot_names = [term.name for term in self.terms()[len(self.scales) :]]
            stages.append(
                CountVectorizerModel.from_vocabulary(
                    slot_names, inputCol="_tokens", outputCol="_slots"
                )
            )
            input_cols.append("_slots")
        return [*stages, VectorAssembler(inputCols=input_cols, outputCol=FEATURES_COL)]

    @property
    def helper_columns(self) -> list[str]:
        numeric_cols = [f"_number_{i}" for i in range(len(self.scales))]
        if self.in_pairs:
            return [
                *numeric_cols,
                *(f"_place_{i}" for i in range(len(self.vocabularies))),
                *self._pairs_sql,
            ]
        slot_cols = ["_slots"] if self.vocabularies else []
        return [*numeric_cols, "_tokens", *slot_cols]

    @cached_property
    def _pairs_sql(self) -> dict[str, str]:
        # If no training row encodes to 0, the only threshold is -0.5, which still splits the first slot from the rest.
        return {
            f"_pair_{i}_{slot}": f"CASE _place_{i} WHEN {slot} THEN -2D WHEN {slot + 1} THEN 1D ELSE 0D END"
            for i, vocabulary in enumerate(self.vocabularies.values())
            for slot in range(0, vocabulary.width, 2)
        }

    def _place_sql(self, name: str) -> str:
        levels, has_pool = self.vocabularies[name]
        level_indices = {level: index for index, level in enumerate(levels)}
        return sql.lookup(
            _level_sql(name), level_indices, len(levels) if has_pool else -1
        )

    def _imputed_sql(self, name: str) -> str:
        return sql.finite(name, otherwise=sql.double(self.scales[name].median))

    def _standardized_sql(self, name: str) -> str:
        scale = self.scales[name]
        return f"({self._imputed_sql(name)} - {sql.double(scale.mean)}) / {sql.double(scale.sd)}"

    def _token_sql(self, name: str) -> str:
        level = _level_sql(name)
        pooled_token = sql.text(Term(name, pooled=True).name)
        if not (
            known_levels := ", ".join(map(sql.text, self.vocabularies[name].levels))
        ):
            return pooled_token
        return f"if({level} IN ({known_levels}), concat({sql.text(Term(name, '').name)}, {level}), {pooled_token})"


def fit_encoding(
    train_df: DataFrame, spec: FeatureSpec, min_level_rows: int
) -> Encoding:
    """Fit medians, scales and vocabularies. Levels with fewer than ``min_level_rows`` rows are pooled."""
    counts_df = feature_counts(train_df, spec).withColumn("fit", lit(ALL_FOLDS))
    return _collect_encodings(counts_df, spec, min_level_rows)[ALL_FOLDS]


def fit_fold_encodings(
    df: DataFrame, spec: FeatureSpec, min_level_rows: int, n_folds: int
) -> dict[int, Encoding]:
    """Fit an encoding for each fold on the other folds, plus one on all rows keyed by :data:`ALL_FOLDS`.

    Counts are additive, so all encodings share a single scan of the data.
    """
    fit_ids = array_except(lit([ALL_FOLDS, *range(n_folds)]), array("fold"))
    counts_df = (
        feature_counts(df, spec, ["fold"])
        .withColumn("fit", explode(fit_ids))
        .groupBy("fit", "feature", "value", "level")
        .agg(F.sum("n").alias("n"))
    )
    return _collect_encodings(counts_df, spec, min_level_rows)


def feature_counts(
    df: DataFrame, spec: FeatureSpec, keys: Sequence[str] = ()
) -> DataFrame:
    """Count rows by ``keys``, ``feature`` (an index into ``spec.inputs``) and numeric ``value`` or ``level``.

    Both are null for a missing numeric value. A missing categorical value has the level :data:`UNKNOWN_LEVEL`.
    """
    exprs = [f"{sql.finite(name)}, string(NULL)" for name in spec.numeric]
    exprs += [f"double(NULL), {_level_sql(name)}" for name in spec.categorical]
    stack_args = ", ".join(f"{index}, {expr}" for index, expr in enumerate(exprs))
    unpivoted_df = df.select(
        *keys,
        F.expr(f"stack({len(exprs)}, {stack_args})").alias("feature", "value", "level"),
    )
    return unpivoted_df.groupBy(unpivoted_df.columns).agg(count("*").alias("n"))


def numeric_scales(value_counts: ValueCounts) -> DataFrame:
    """Compute the exact ``median`` and post-imputation ``mean`` and ``sd`` of each numeric feature.

    ``value_counts`` wraps the output of :func:`feature_counts`. A feature with no finite values is
    imputed with 0, and a constant feature gets an ``sd`` of 1.
    """
    # A shuffle join would make a single task read and sort all the distinct values of a feature.
    medians_df = broadcast_if_few(
        *materialize_with_metrics(value_counts.quantiles([0.5]))
    )
    median = coalesce(col("quantiles")[0], lit(0.0))
    # Centering on the median avoids the catastrophic cancellation of raw moments, and imputed values contribute 0.
    deviation = coalesce(col("value") - median, lit(0.0))
    mean_dev, mean_sq_dev = (
        F.sum(col("n") * moment) / F.sum("n")
        for moment in (deviation, deviation * deviation)
    )
    return (
        skew_join(
            value_counts.counts.filter(col("level").isNull()),
            medians_df,
            value_counts.keys,
            "left",
        )
        .groupBy(*value_counts.keys)
        .agg(
            F.sum("n").alias("n_rows"),
            F.min(median).alias("median"),
            (F.min(median) + mean_dev).alias("mean"),
            when(mean_sq_dev > 0, sqrt(mean_sq_dev - mean_dev * mean_dev))
            .otherwise(1.0)
            .alias("sd"),
        )
    )


def level_table(
    train_df: DataFrame, spec: FeatureSpec, min_level_rows: int
) -> DataFrame:
    """Return the row count and slot of every categorical level in the training data, including rare levels."""
    counts_df = materialize(feature_counts(train_df, FeatureSpec((), spec.categorical)))
    is_pooled = col("n") < min_level_rows
    ranked_df = with_group_position(counts_df, ["feature"], [is_pooled, "level"])
    pool_slots_df = counts_df.groupBy("feature").agg(
        count_if(~is_pooled).alias("pool_slot")
    )
    return skew_join(ranked_df, pool_slots_df, ["feature"], "left").select(
        lit(list(spec.categorical))[col("feature")].alias("feature"),
        "level",
        col("n").alias("n_rows"),
        is_pooled.alias("pooled"),
        least("position", "pool_slot").cast("int").alias("slot"),
    )


def approximate_medians(train_df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Estimate the imputation medians within 0.01% rank error, in one pass that shuffles only small sketches."""
    summaries = (
        f"""struct({sql.text(name)} AS feature, count({value}) AS n_values, count_if({value} IS NULL) AS n_missing,
            percentile_approx({value}, 0.5, {_MEDIAN_ACCURACY}) AS approx_median)"""
        for name, value in zip(spec.numeric, map(sql.finite, spec.numeric), strict=True)
    )
    return train_df.selectExpr(f"array({', '.join(summaries)}) AS summaries").select(
        inline("summaries")
    )


def _collect_encodings(
    counts_df: DataFrame, spec: FeatureSpec, min_level_rows: int
) -> dict[int, Encoding]:
    """Build one encoding per fit. Rare levels are pooled first, so only model terms are collected to the driver."""
    value_counts = ValueCounts(counts_df, ["fit", "feature"])
    frequent_level = when(col("n") >= min_level_rows, col("level")).alias("level")
    levels_df = value_counts.counts.filter(col("level").isNotNull())
    terms_df = levels_df.groupBy("fit", "feature", frequent_level).agg(
        F.sum("n").alias("n_rows")
    )
    if spec.numeric:
        terms_df = terms_df.unionByName(
            numeric_scales(value_counts), allowMissingColumns=True
        )
    rows = terms_df.take(_MAX_TERMS + 1)
    if not rows:
        raise ValueError("there are no training rows to learn the preprocessing from")
    if len(rows) > _MAX_TERMS:
        raise ValueError(
            f"the categories need more than {_MAX_TERMS} slots; raise min_level_rows"
        )

    rows_by_fit: dict[int, dict[str, list]] = {}
    for row in rows:
        rows_by_fit.setdefault(row.fit, {}).setdefault(
            spec.inputs[row.feature], []
        ).append(row)
    return {
        fit_id: _build_encoding(rows_by_feature, spec)
        for fit_id, rows_by_feature in rows_by_fit.items()
    }


def _build_encoding(by_feature: Mapping[str, list], spec: FeatureSpec) -> Encoding:
    scales = {
        name: NumericScale(row.median, row.mean, row.sd)
        for name in spec.numeric
        for row in by_feature[name]
    }
    vocabularies = {}
    for name in spec.categorical:
        levels = {row.level for row in by_feature[name]}
        vocabularies[name] = Vocabulary(
            tuple(sorted(levels - {None})), has_pool=None in levels
        )
    return Encoding(
        scales,
        vocabularies,
        n_rows=sum(row.n_rows for row in by_feature[spec.inputs[0]]),
    )


def _level_sql(name: str) -> str:
    return f"coalesce({sql.category(name)}, '{UNKNOWN_LEVEL}')"
