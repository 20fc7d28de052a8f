"""Filter and cast a band table into a feature frame for model training."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if

from buscadence.functions import sql_text as sql
from buscadence.functions.parsing import is_finite
from buscadence.settings import DEFAULTS, FeatureSpec
from buscadence.sources.tables import require_columns

log = logging.getLogger(__name__)


def filter_usable_bands(
    bands: DataFrame, spec: FeatureSpec = DEFAULTS.features
) -> DataFrame:
    """Keep bands with non-null group keys (for splitting) and a finite, positive target (for the log transform)."""
    return require_columns(bands, [*spec.group, spec.target], "the band table").filter(
        _is_usable(spec)
    )


def build_feature_frame(
    bands: DataFrame, spec: FeatureSpec = DEFAULTS.features, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns, group keys, features and target from the usable bands.

    Numeric features are cast to double, with non-finite values set to null, and categorical features to
    string. Nothing is imputed here, since imputation must be fitted on the training rows only.
    """
    require_columns(bands, [*keep, *spec.columns], "the band table")
    return filter_usable_bands(bands, spec).selectExpr(
        *(
            sql.quote_identifier(name)
            for name in dict.fromkeys([*keep, *spec.group])
            if name not in spec.inputs
        ),
        *(
            f"{sql.finite(name)} AS {sql.quote_identifier(name)}"
            for name in spec.numeric
        ),
        *(
            f"{sql.category(name)} AS {sql.quote_identifier(name)}"
            for name in spec.categorical
        ),
        f"CAST({sql.quote_identifier(spec.target)} AS DOUBLE)",
    )


def report_unusable(bands: DataFrame, spec: FeatureSpec = DEFAULTS.features) -> int:
    """Log and return the number of rows that :func:`filter_usable_bands` drops."""
    n_rows, n_usable = bands.agg(count("*"), count_if(_is_usable(spec))).first()
    log.info("%d of %d bands are not usable", n_rows - n_usable, n_rows)
    return n_rows - n_usable


def _is_usable(spec: FeatureSpec) -> Column:
    target = col(spec.target)
    return reduce(
        and_,
        (col(key).isNotNull() for key in spec.group),
        (target > 0) & is_finite(target),
    )
