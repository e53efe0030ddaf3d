"""DataFrame operators: preparation, profiling, features, models and evaluation."""
