"""Data quality audits of the feeds: received records, rejected records and inconsistencies."""
