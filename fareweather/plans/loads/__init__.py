"""Idempotent, resumable loads that neither lose nor duplicate rows."""
