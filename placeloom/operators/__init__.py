"""Reusable DataFrame transformations for plans, analyses and jobs."""
