"""Readers and parsers for stored tables, downloaded files and telemetry services."""
