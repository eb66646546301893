"""Queries and jobs. Each ``run_*`` function takes (spark, dataset folder) and returns a DataFrame."""
