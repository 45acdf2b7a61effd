"""DataFrame operators: features, encoders, splits, metrics, models, explanations."""
