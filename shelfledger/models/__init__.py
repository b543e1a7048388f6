"""Forecasting and ML jobs. Each saves its model and metrics report under ``<target>/<job name>``."""
