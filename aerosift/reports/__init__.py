"""Sensor health, fleet and air quality reports built from readings or hourly tables."""
