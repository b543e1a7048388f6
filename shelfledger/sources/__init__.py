"""Schemas, file formats and readers for the source tables."""
