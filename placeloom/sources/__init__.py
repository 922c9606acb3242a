"""Readers and parsers that turn stored inputs into DataFrames with declared schemas."""
