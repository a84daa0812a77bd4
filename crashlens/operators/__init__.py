"""Reusable DataFrame operators: top-k, per-group ranking, skew-safe joins, sketches."""
