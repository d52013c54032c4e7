"""Sensor health checks and local climate analyses."""
