"""Data contracts, drift detection and model monitoring on Apache Spark."""

from sparkmon.contract import Contract, Feature, Target

__version__ = "0.1.0"
__all__ = ["Contract", "Feature", "Target"]
