"""Column expressions for splitting and normalising compound area names."""

from __future__ import annotations

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from fareweather.functions.values import ColumnOrName

# Delimiters within compound taxi zone and neighbourhood (NTA) names.
ZONE_DELIMITER = "/"
NTA_DELIMITER = "-"


def split_name(name: ColumnOrName, *delimiters: str) -> Column:
    """Split a name on literal delimiters, preserving whitespace and empty parts."""
    return F.split(name, "|".join(map(re.escape, delimiters)))


def split_and_normalise_name(name: ColumnOrName, *delimiters: str) -> Column:
    """Split a name into trimmed, non-empty parts, lowercasing only ASCII letters."""
    lowercased = F.translate(name, string.ascii_uppercase, string.ascii_lowercase)
    parts = split_name(lowercased, *delimiters)
    return F.array_remove(F.transform(parts, lambda part: F.trim(part)), "")
