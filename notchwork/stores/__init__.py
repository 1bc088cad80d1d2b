"""Persisted results that are updated incrementally across runs."""
