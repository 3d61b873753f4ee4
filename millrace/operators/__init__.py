"""Distributed versions of ordered computations that Spark window functions would run in a single task."""
