"""Distributed operators: splits, ordered running totals, binary curves, indexing,
feature statistics, model fitting, run-log merging and text counting."""
