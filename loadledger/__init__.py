"""Spark jobs for daily demand data that is subject to upstream revisions."""

__version__ = "0.1.0"
