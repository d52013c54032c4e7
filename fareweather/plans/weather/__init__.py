"""Analyses that join the two fact tables to relate taxi demand to air temperature."""
