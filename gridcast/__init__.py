"""gridcast: forecasting and backtesting many half-hourly load series at once on Spark.

Raw settlement readings, weather responses and a holiday feed become validated,
gap-aware half-hourly tables; from those the library builds leakage-safe
features, runs seasonal baselines and learned models from many forecast origins,
attaches conformal prediction bands, and scores and profiles the results. Every
step is a DataFrame plan keyed by feeder, so the work spreads over the cluster.
"""

__version__ = "0.1.0"
