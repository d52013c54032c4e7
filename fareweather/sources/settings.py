"""Suggested Spark settings for the star schema. Apply at session startup; jobs never set them."""

from __future__ import annotations

# Partitioned tables have many small files, which are expensive to process for their size. These
# settings spread that work across all cores and avoid launching one listing task per directory.
SUGGESTED_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4KB",
    "spark.sql.files.openCostInBytes": "1MB",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
}
