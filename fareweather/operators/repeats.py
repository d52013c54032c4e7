"""Hash-based pre-filtering of potential duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareweather.functions.values import ColumnOrName
from fareweather.operators.joins import materialize_lookup


def split_duplicate_candidates(
    df: DataFrame, *keys: ColumnOrName
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key is guaranteed unique and potential duplicates.

    Grouping by a nearly unique key holds every row in memory and shuffles it, so only a 64-bit hash
    of the key is counted. Null equals null and NaN equals NaN. Hashes can collide, so callers must
    still compare the candidates exactly. ``df`` is read for the count and again for each output,
    and must not change between reads.
    """
    key_hash = F.xxhash64(*keys)
    counts = df.groupBy(key_hash.alias("_key_hash")).count()
    duplicate_hashes = materialize_lookup(
        counts.filter(F.col("count") > 1).select("_key_hash")
    )
    same_hash = key_hash == F.col("_key_hash")
    return df.join(duplicate_hashes, same_hash, "left_anti"), df.join(
        duplicate_hashes, same_hash, "left_semi"
    )
