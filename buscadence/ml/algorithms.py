"""The five regression algorithms and their default hyperparameter grids.

A learner prepares its training data once and can then be fitted with any hyperparameters. Each fit returns
a standard ``PipelineModel`` that takes raw bands and adds ``predicted_s``. Headways are skewed, so models
are trained on the log-transformed target and convert their predictions back to seconds.
"""

from __future__ import annotations

import inspect
import math
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from itertools import product
from typing import Any, ClassVar

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressionModel,
    GBTRegressor,
    LinearRegression,
    RandomForestRegressor,
    RegressionModel,
    Regressor,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    log,
    raise_error,
    stddev_samp,
    struct,
    when,
    xxhash64,
)

from buscadence.functions.parsing import is_finite
from buscadence.functions.sql_text import isolate_codegen
from buscadence.ml import early_stopping, normal_equations
from buscadence.ml.encoding import FEATURES_COL, Encoding, Term
from buscadence.operators.ranking import with_duplicate_index, with_position
from buscadence.runtime import materialize, materialize_with_metrics
from buscadence.settings import FeatureSpec, Settings

Parameters = Mapping[str, Any]
Grid = Mapping[str, Sequence[Any]]

PREDICTION_COL = "predicted_s"
LABEL_COL = "_label"
# Maximum number of cross-product sums that a ridge fit collects to the driver.
MAX_RIDGE_PRODUCTS = 500_000

_OUTPUT_COL = "_output"
_MAX_TREE_DEPTH = 30
_THRESHOLD_BINS = 255
# Every boosting task is serialized with all trees trained since the residuals were last checkpointed.
_TREES_PER_CHECKPOINT = 4
_MIN_ROWS_PER_TREE_TASK = 5_000
# A running fit caches its binned rows in memory, at several hundred bytes per row.
_CACHED_ROWS_PER_CORE = 1_000_000
# Below this row count scheduling overhead dominates, so a narrower feature vector is not worth the larger query plan.
_FEWEST_ROWS_TO_PAIR_SLOTS = 100_000
# Larger training sets are sorted by route and partitioned round-robin in chunks of _ROWS_PER_RUN rows.
_FEWEST_ROWS_TO_ORDER = 100_000
_ROWS_PER_RUN = 256
# Above this many rows per possible leaf of a tree, random forests disable node ID caching.
_MAX_TRACKED_ROWS_PER_LEAF = 32


class Learner(ABC):
    """An algorithm bound to training data ``df``, as laid out by :meth:`arrange`, and the ``encoding`` fitted on it."""

    default_grid: ClassVar[Grid]

    def __init__(
        self,
        df: DataFrame,
        encoding: Encoding,
        settings: Settings,
        log_target: bool = True,
    ) -> None:
        self.encoding = encoding
        self.settings = settings
        self.log_target = log_target
        self.seed = settings.training.seed
        target_col = settings.features.target
        label = log(target_col) if log_target else col(target_col).cast("double")
        invalid_label_error = raise_error(
            f"{target_col} must be finite and above 0 in every training row"
        )
        validated_label = when(is_finite(label), label).otherwise(invalid_label_error)
        self._prepare(df.withColumn(LABEL_COL, validated_label))

    @classmethod
    def arrange(
        cls, df: DataFrame, n_rows: int, settings: Settings, concurrent_fits: int = 1
    ) -> DataFrame:
        """Partition and sort ``df`` as needed for training. Filters preserve the layout, so all folds can share it."""
        return df

    @classmethod
    def fits_at_once(cls, n_rows: int, cores: int, settings: Settings) -> int:
        """Return the maximum number of concurrent fits on ``n_rows`` rows."""
        return settings.training.parallelism

    @classmethod
    def candidates(cls, grid: Grid | None = None) -> list[dict[str, Any]]:
        """Return every hyperparameter combination in ``grid``. An empty grid yields one candidate with the defaults."""
        grid = cls.default_grid if grid is None else grid
        valid_params = list(inspect.signature(cls.fit).parameters)[1:]
        if invalid := [
            name
            for name, values in grid.items()
            if name not in valid_params or not values
        ]:
            raise ValueError(
                f"unknown or empty grid parameters {invalid}; give values for any of {valid_params}"
            )
        return [
            dict(zip(grid, values, strict=True)) for values in product(*grid.values())
        ]

    @abstractmethod
    def fit(self) -> PipelineModel:
        """Fit one model. Subclasses add their hyperparameters as keyword arguments."""

    def findings(self, model: PipelineModel) -> dict[str, Any]:
        """Return training diagnostics for ``model``, such as early stopping results."""
        return {}

    @abstractmethod
    def _prepare(self, labelled_df: DataFrame) -> None:
        """Run the preprocessing shared by all fits."""

    def _prediction_sql(self, output: str) -> str:
        seconds_sql = f"exp({output})" if self.log_target else output
        return f"{seconds_sql} AS {PREDICTION_COL}"


class Ridge(Learner):
    """Ridge regression: minimizes the sum of squared errors plus ``alpha`` times the sum of squared weights.

    The weights are solved exactly from the normal equations. If high-cardinality features produce too many
    cross-product sums to collect, Spark ML minimizes the same objective with distributed L-BFGS instead.
    """

    default_grid: ClassVar[Grid] = {"alpha": (0.1, 1.0, 10.0, 100.0)}

    def fit(self, alpha: float = 1.0) -> PipelineModel:
        """Fit the model and express it as a single SQL expression, so scoring needs no feature vectors."""
        prediction_sql = self._prediction_sql(
            isolate_codegen(self.encoding.linear_sql(*self.weights(alpha)))
        )
        return PipelineModel(
            [SQLTransformer(statement=f"SELECT *, {prediction_sql} FROM __THIS__")]
        )

    def weights(self, alpha: float) -> tuple[float, dict[Term, float]]:
        """Return the intercept and the weight of each term."""
        terms = self.encoding.terms()
        if self._products is None:
            model = self._by_descent(alpha)
            return model.intercept, dict(
                zip(terms, model.coefficients.toArray().tolist(), strict=True)
            )
        solution = normal_equations.solve_ridge(self._products, alpha).to_dict()
        return solution[normal_equations.INTERCEPT], {
            term: solution[str(slot)] for slot, term in enumerate(terms)
        }

    def _prepare(self, labelled_df: DataFrame) -> None:
        numeric_cols = {
            str(slot): column
            for slot, column in enumerate(self.encoding.standardized())
        }
        products_df = normal_equations.sum_products(
            labelled_df, col(LABEL_COL), numeric_cols, self.encoding.slots(), lit("all")
        )
        products_df, n_products = materialize_with_metrics(products_df.drop("model"))
        self._products = (
            products_df.toArrow().to_pandas()
            if n_products <= MAX_RIDGE_PRODUCTS
            else None
        )
        if self._products is None:
            vectors_df = self.encoding.transform(labelled_df).select(
                FEATURES_COL, LABEL_COL
            )
            self._vectors, _, self._label_sd = materialize_with_metrics(
                vectors_df, stddev_samp(LABEL_COL)
            )

    def _by_descent(self, alpha: float) -> RegressionModel:
        # Rescale alpha because Spark averages the errors and divides the penalty by the label's standard deviation.
        reg_param = alpha * self._label_sd / self.encoding.n_rows
        regressor = LinearRegression(
            regParam=reg_param,
            standardization=False,
            solver="l-bfgs",
            maxIter=5000,
            tol=1e-12,
        )
        return regressor.setParams(featuresCol=FEATURES_COL, labelCol=LABEL_COL).fit(
            self._vectors
        )


class VectorLearner(Learner):
    """Base class for Spark ML regressors. Feature vectors are materialized because each fit reads them many times."""

    @staticmethod
    def regressor_of(model: PipelineModel) -> RegressionModel:
        return model.stages[-2]

    def _prepare(self, labelled_df: DataFrame) -> None:
        self.vectors = self._encoded(labelled_df)

    def _encoded(self, labelled_df: DataFrame) -> DataFrame:
        return materialize(
            self.encoding.transform(labelled_df).select(FEATURES_COL, LABEL_COL)
        )

    def _run(self, regressor: Regressor) -> RegressionModel:
        return regressor.fit(self.vectors)

    def _fit(self, regressor: Regressor) -> PipelineModel:
        model = self._run(
            regressor.setParams(
                featuresCol=FEATURES_COL, labelCol=LABEL_COL, predictionCol=_OUTPUT_COL
            )
        )
        helper_cols = ", ".join(
            [*self.encoding.helper_columns, FEATURES_COL, _OUTPUT_COL]
        )
        postprocess_sql = f"SELECT * EXCEPT ({helper_cols}), {self._prediction_sql(_OUTPUT_COL)} FROM __THIS__"
        return PipelineModel(
            [*self.encoding.stages, model, SQLTransformer(statement=postprocess_sql)]
        )


class Lasso(VectorLearner):
    """Lasso regression: minimizes half the mean squared error plus ``alpha`` times the sum of absolute weights."""

    default_grid: ClassVar[Grid] = {"alpha": (0.001, 0.01, 0.1)}

    def fit(self, alpha: float = 1.0) -> PipelineModel:
        return self._fit(
            LinearRegression(
                regParam=alpha,
                elasticNetParam=1.0,
                standardization=False,
                maxIter=5000,
                tol=1e-12,
            )
        )


class TreeLearner(VectorLearner):
    """Base class for tree models. Training is deterministic given the same data, seed and number of cores.

    Partitioning and row order affect sampling, so both are derived from the row values. Numeric features are
    not scaled: scaling has no effect on splits, except that rounding error in a mean could shift a threshold.
    """

    most_rows_per_task: ClassVar[int] = 1_000_000

    @classmethod
    def arrange(
        cls, df: DataFrame, n_rows: int, settings: Settings, concurrent_fits: int = 1
    ) -> DataFrame:
        """Repartition for one fit's share of the cores, avoiding tasks so small that histogram overhead dominates."""
        cores_per_fit = math.ceil(
            df.sparkSession.sparkContext.defaultParallelism / concurrent_fits
        )
        n_waves = math.ceil(n_rows / (cores_per_fit * cls.most_rows_per_task))
        n_partitions = max(
            1, min(n_waves * cores_per_fit, n_rows // _MIN_ROWS_PER_TREE_TASK)
        )
        training_cols = [
            name for name in (*settings.features.columns, "fold") if name in df.columns
        ]
        if n_rows >= _FEWEST_ROWS_TO_ORDER:
            return materialize(
                _repartition_by_route(
                    df.select(training_cols), settings.features, n_partitions
                )
            )
        indexed_df = with_duplicate_index(df.select(training_cols))
        row_hash = xxhash64(*indexed_df.columns)
        return materialize(
            indexed_df.repartition(n_partitions, row_hash).sortWithinPartitions(
                row_hash, *training_cols
            )
        )

    @classmethod
    def fits_at_once(cls, n_rows: int, cores: int, settings: Settings) -> int:
        """Limit concurrent fits to avoid cache eviction, which would force disk reads at every level of every tree."""
        return max(
            1,
            min(settings.training.parallelism, cores * _CACHED_ROWS_PER_CORE // n_rows),
        )

    def _prepare(self, labelled_df: DataFrame) -> None:
        self.encoding = self.encoding.unscaled()
        # Narrow the vectors: Spark stores rows densely and scans every element at every level of every tree.
        if self.encoding.n_rows >= _FEWEST_ROWS_TO_PAIR_SLOTS:
            self.encoding = self.encoding.paired()
        super()._prepare(labelled_df)


class DecisionTree(TreeLearner):
    """A single regression tree. ``max_depth=None`` uses the maximum depth that Spark supports."""

    default_grid: ClassVar[Grid] = {"max_depth": (4, 8, 12, None)}

    def fit(
        self, max_depth: int | None = None, max_bins: int = _THRESHOLD_BINS
    ) -> PipelineModel:
        """Fit the tree, caching node IDs so that jobs do not serialize the whole tree, which grows with the data."""
        depth = max_depth or _MAX_TREE_DEPTH
        return self._fit(
            DecisionTreeRegressor(
                maxDepth=depth,
                maxBins=max_bins,
                cacheNodeIds=True,
                maxMemoryInMB=64,
                seed=self.seed,
            )
        )


class RandomForest(TreeLearner):
    """A random forest that averages trees trained on bootstrap samples and considers all features at each split."""

    default_grid: ClassVar[Grid] = {"min_leaf_rows": (1, 5, 20)}

    def fit(
        self,
        min_leaf_rows: int = 1,
        trees: int = 200,
        max_depth: int = 12,
        max_bins: int = _THRESHOLD_BINS,
    ) -> PipelineModel:
        """Fit the forest. Only small datasets cache node IDs, as that makes each job store an ID per row and tree."""
        forest = RandomForestRegressor(
            numTrees=trees,
            minInstancesPerNode=min_leaf_rows,
            featureSubsetStrategy="all",
            maxDepth=max_depth,
            maxBins=max_bins,
            cacheNodeIds=self.encoding.n_rows
            <= _MAX_TRACKED_ROWS_PER_LEAF * 2**max_depth,
            maxMemoryInMB=64,
            seed=self.seed,
        )
        return self._fit(forest)


class Boosting(TreeLearner):
    """Gradient-boosted trees with squared loss. Spark grows trees level-wise, so 31 leaves map to depth 5.

    Spark gives the first tree full weight and fits later trees to twice the residual. The step size is therefore
    set to half the learning rate, so that each later tree corrects ``learning_rate`` times the residual.
    """

    default_grid: ClassVar[Grid] = {
        "learning_rate": (0.05, 0.1),
        "max_leaves": (15, 31),
    }
    # Shallow trees have small histograms, so extra tasks add little overhead.
    most_rows_per_task: ClassVar[int] = 250_000

    def fit(
        self,
        learning_rate: float = 0.1,
        max_leaves: int = 31,
        trees: int = 100,
        min_leaf_rows: int = 20,
        max_bins: int = _THRESHOLD_BINS,
    ) -> PipelineModel:
        booster = GBTRegressor(
            lossType="squared",
            stepSize=learning_rate / 2,
            maxDepth=(max_leaves - 1).bit_length(),
            maxIter=trees,
            minInstancesPerNode=min_leaf_rows,
            maxBins=max_bins,
            checkpointInterval=_TREES_PER_CHECKPOINT,
            seed=self.seed,
        )
        return self._fit(booster)


class EarlyStoppedBoosting(Boosting):
    """Gradient boosting with early stopping, holding out entire routes as the validation set.

    Spark's built-in validation has no patience setting: it stops at the first tree that does not improve the loss.
    Instead, all trees are trained and the ensemble is truncated at the early stopping point. This is safe because
    no tree depends on a later one.
    """

    def findings(self, model: PipelineModel) -> dict[str, Any]:
        losses = self.regressor_of(model).evaluateEachIteration(
            self.validation, "squared"
        )
        return {
            "best_round": losses.index(min(losses)) + 1,
            "n_trees": len(losses),
            "validation_loss": losses[-1],
        }

    def _prepare(self, labelled_df: DataFrame) -> None:
        is_validation = early_stopping.held_back(labelled_df, self.settings)
        super()._prepare(labelled_df.where(~is_validation))
        self.validation = self._encoded(labelled_df.where(is_validation))

    def _run(self, regressor: Regressor) -> GBTRegressionModel:
        booster = super()._run(regressor)
        _, last_iteration = early_stopping.find_stopping_point(
            booster.evaluateEachIteration(self.validation, "squared")
        )
        return early_stopping.truncate_ensemble(booster, last_iteration + 1)


# Learner classes, keyed by the algorithm names used in settings and reports.
ALGORITHMS: dict[str, type[Learner]] = {
    "ridge": Ridge,
    "lasso": Lasso,
    "arvore": DecisionTree,
    "floresta": RandomForest,
    "boosting": Boosting,
}


def get_learner_class(name: str, stop_early: bool = False) -> type[Learner]:
    if name not in ALGORITHMS:
        raise ValueError(
            f"unknown algorithm {name!r}; choose one of {', '.join(ALGORITHMS)}"
        )
    return (
        EarlyStoppedBoosting if stop_early and name == "boosting" else ALGORITHMS[name]
    )


def _repartition_by_route(
    df: DataFrame, spec: FeatureSpec, n_partitions: int
) -> DataFrame:
    """Repartition ``df`` evenly, keeping each route's bands adjacent. A large route still spans many partitions.

    Bands of the same route share most features, so they follow the same tree branches and update histogram bins
    that are already in the CPU cache.
    """
    sort_cols = [
        name
        for name in dict.fromkeys([*spec.group, *spec.categorical, *df.columns])
        if name in df.columns
    ]
    ranked_df = with_position(
        df.select(struct(*df.columns).alias("_row")),
        [col("_row")[name] for name in sort_cols],
    )
    partition_id = expr(f"int(position div {_ROWS_PER_RUN} % {n_partitions})")
    return (
        ranked_df.repartitionById(n_partitions, partition_id)
        .sortWithinPartitions("position")
        .select("_row.*")
    )
