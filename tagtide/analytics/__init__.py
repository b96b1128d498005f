"""Batch analyses. Each takes DataFrames of statuses and returns a DataFrame."""
