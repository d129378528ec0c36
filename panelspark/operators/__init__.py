"""DataFrame operators: features, ranks, correlations, splits, metrics, models."""
