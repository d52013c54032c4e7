"""Demand, travel time and temperature models, all trained and scored in Spark."""
