"""Bus service analytics on Spark: compute route frequencies and predict headways from similar routes."""

from buscadence.settings import City, FeatureSpec, Settings, Training

__all__ = ["City", "FeatureSpec", "Settings", "Training"]
__version__ = "0.1.0"
