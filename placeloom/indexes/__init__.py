"""Persisted graph indexes, each serving one type of lookup without a full scan."""
