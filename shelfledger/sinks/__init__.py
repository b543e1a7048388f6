"""Idempotent writers for output tables, so that interrupted runs can be retried."""
