"""countwatch: anomaly detection for very many keyed weekly event-count series on Spark.

Raw events (or pre-aggregated weekly counts) are rolled up into gap-free weekly series,
each week is scored by six detectors (Poisson and negative binomial regression, seasonal
decomposition, an additive trend model, isolation scoring and a rolling z-score), the
detectors vote, change points are located, and report tables rank and evaluate the result.

Every operator takes and returns a Spark DataFrame.  Closed forms are Spark column
expressions; only the iterative per-series model fits run as NumPy inside grouped maps.
"""

SERIES_KEY = ("insight_type", "target_key")

__all__ = ["SERIES_KEY"]
