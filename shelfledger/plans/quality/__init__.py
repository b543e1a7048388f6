"""Data quality checks for the sources and the nightly run's outputs."""
