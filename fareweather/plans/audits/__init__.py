"""Data quality checks and audits of rows that the build drops, duplicates or fails to reject."""
