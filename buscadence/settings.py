"""Analysis settings and their defaults."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from pathlib import Path
from typing import Any


@dataclass(frozen=True)
class City:
    """City center coordinates and the maximum distance for matching a stop to a corridor stop."""

    corridor_radius_m: float = 120.0
    # The central square of São Paulo.
    center_lat: float = -23.550520
    center_lon: float = -46.633308


@dataclass(frozen=True)
class FeatureSpec:
    """Feature, target and group columns of a model. Rows with the same ``group`` key always share a split and fold."""

    numeric: Sequence[str] = (
        "start_hour",
        "n_stops",
        "length_km",
        "duration_min",
        "speed_kmh",
        "stops_per_km",
        "origin_center_km",
        "dest_center_km",
        "origin_routes",
        "dest_routes",
        "corridor_share",
    )
    categorical: Sequence[str] = (
        "day_period",
        "day_type",
        "direction",
        "operating_area",
        "line_type",
        "main_corridor",
    )
    target: str = "headway_s"
    group: Sequence[str] = ("feed_id", "route_id")

    @property
    def inputs(self) -> tuple[str, ...]:
        return (*self.numeric, *self.categorical)

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(dict.fromkeys([*self.group, *self.inputs, self.target]))


@dataclass(frozen=True)
class Training:
    """Settings for model tuning and evaluation.

    ``grids`` maps each algorithm to its hyperparameter grid; an algorithm that
    is not listed uses its default grid. Category levels with fewer than ``min_level_rows`` training
    rows are pooled. Up to ``parallelism`` fits are submitted to the cluster at a time. With
    ``early_stopping``, the number of boosted trees is selected on a validation subset of the training routes.
    """

    algorithm: str = "boosting"
    grids: Mapping[str, Mapping[str, Sequence[Any]]] = field(default_factory=dict)
    seed: int = 42
    test_fraction: float = 0.25
    folds: int = 5
    min_level_rows: int = 20
    importance_repeats: int = 5
    parallelism: int = 20
    early_stopping: bool = False


@dataclass(frozen=True)
class Settings:
    """Configuration shared by all pipeline stages."""

    city: City = City()
    features: FeatureSpec = FeatureSpec()
    training: Training = field(default_factory=Training)

    @classmethod
    def from_toml(cls, path: str) -> Settings:
        """Read overrides from the ``[city]``, ``[features]`` and ``[training]`` tables of a TOML file."""
        sections = {"city": City, "features": FeatureSpec, "training": Training}
        config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        if unknown := sorted(set(config) - set(sections)):
            raise ValueError(
                f"{path} has unknown sections {unknown}; use {list(sections)}"
            )
        return cls(
            **{name: sections[name](**values) for name, values in config.items()}
        )

    def with_city(self, **changes: float) -> Settings:
        return replace(self, city=replace(self.city, **changes))

    def with_training(self, **changes: Any) -> Settings:
        return replace(self, training=replace(self.training, **changes))


DEFAULTS = Settings()
