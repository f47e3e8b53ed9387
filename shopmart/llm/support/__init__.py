"""Shared utilities for corpus operators: array helpers, span expressions and sharded lookups."""
