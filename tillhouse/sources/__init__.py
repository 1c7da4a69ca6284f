"""Data sources and sinks: input datasets, stored tables, CSV files and topics."""
