"""Analytical queries on a graph or its exports. Each takes DataFrames and returns a DataFrame."""
