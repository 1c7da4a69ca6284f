"""Batch audits of the event stream's message delivery and payloads."""
