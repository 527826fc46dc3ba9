"""Customer churn and lifetime value from a retail sales log, on Apache Spark."""

from tillworth.settings import Grain, Rules, Settings

__all__ = ["Grain", "Rules", "Settings"]
