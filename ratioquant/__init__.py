"""Outlier-resistant light/heavy protein quantification on Apache Spark."""

from ratioquant.config import ExportNaming, FenceRule, HitRules

__all__ = ["ExportNaming", "FenceRule", "HitRules"]
__version__ = "0.2.0"
