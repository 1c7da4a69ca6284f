"""Shared utilities for the corpus operators: text batching, shuffles of small records and intermediate tables."""
