"""Taxi demand and revenue reports by time and location."""
