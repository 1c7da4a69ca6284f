"""Batch pipeline from CSV files to bronze, silver and gold tables and a verification report."""
