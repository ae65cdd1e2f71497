"""Transformations from plant telemetry to reports, features and indicators. None of them persists a table."""
