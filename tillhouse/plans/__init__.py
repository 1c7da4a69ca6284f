"""Batch jobs, grouped by the team that runs them."""
