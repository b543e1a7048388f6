"""Build, refresh, merge, backfill and export the published tables."""
