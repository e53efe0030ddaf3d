"""snapcount: multiclass play prediction on Spark.

DataFrame operators to load and clean play-by-play data, profile it,
engineer features, split it by season, train decision trees, random
forests and multiclass gradient-boosted trees, evaluate and explain the
models, and score new plays in batch or with Structured Streaming.
"""

__version__ = "0.1.0"
