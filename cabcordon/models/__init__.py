"""Statistical models that are trained on trip aggregates and score rows on the executors."""
