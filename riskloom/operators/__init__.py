"""Skew-tolerant DataFrame operators for joins, ordering, statistics, sampling and metrics."""
