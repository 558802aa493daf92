"""DataFrame-to-DataFrame operators: grids, features, backtests, metrics, models."""
