"""Spark reports, validated writes and an incremental star-schema warehouse for an online shop."""

__version__ = "0.1.0"
