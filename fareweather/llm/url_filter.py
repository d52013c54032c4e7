"""Allow or block URLs using host and path rules stored in a sorted digest array.

Spark generates and hashes the few candidate rule keys for each URL. Tasks look up those digests in
a memory-mapped array, which avoids shuffling the pages and is unaffected by host skew.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareweather.llm import arrays
from fareweather.llm.batches import with_batch_columns
from fareweather.llm.columns import (
    ascii_lower,
    let,
    unused_column_name,
    sanitize_text,
    left_join_lookup,
)
from fareweather.llm.digest_array import DigestFiles
from fareweather.sources.scratch import materialize_with_metrics

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "verdict string, host string, path string"
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# Fixed overhead per rule: a digest, a verdict and two string offsets.
_BYTES_PER_RULE = 24


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    *,
    default: str = ALLOW,
    max_array_bytes: int = 2 * 1024**3,
    url: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule`` (its host plus path) and ``verdict`` columns.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path
    continues to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. A rule matches
    its host and all subdomains when its path is a prefix of the URL path. The longest rule wins,
    with ties going to the longer host. With no match, ``rule`` is null and the verdict is ``default``.

    ``rules`` must follow ``RULE_SCHEMA``. A null path is treated as empty and matches any path.
    Rules that can never match or have an invalid verdict are ignored. ``block`` takes precedence
    among duplicate rules. If the rules exceed ``max_array_bytes``, they are joined instead of being
    copied to the executors, with the same result.

    All rows of ``pages`` are preserved, including duplicates. Existing output columns are replaced.
    """
    entries, metrics = materialize_with_metrics(
        _build_rule_entries(rules),
        size=F.sum(F.octet_length("key") + _BYTES_PER_RULE),
        most_labels=F.max("labels"),
        path_lengths=F.collect_set("path_length"),
    )
    host, path = (
        F.regexp_extract(sanitize_text(url), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed = pages.withColumns({"host": ascii_lower(host), "path": path})
    keys = _candidate_keys(metrics["most_labels"] or 1, metrics["path_lengths"] or [0])
    if (metrics["size"] or 0) <= max_array_bytes:
        matched, match_col = _match_by_digest_array(parsed, keys, entries)
    else:
        matched, match_col = _match_by_join(parsed, keys, entries)
    verdict = F.coalesce(F.col(match_col)["value"], F.lit(default))
    return matched.withColumns(
        {"rule": F.col(match_col)["key"], "verdict": verdict}
    ).drop(match_col)


def _build_rule_entries(rules: DataFrame) -> DataFrame:
    host = ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    can_match = (
        (host != "") & ~host.contains("/") & ((path == "") | path.startswith("/"))
    )
    return (
        rules.filter(can_match & F.col("verdict").isin(ALLOW, BLOCK))
        .groupBy(
            F.concat(host, path).alias("key"),
            F.size(F.split(host, r"\.")).alias("labels"),
            F.length(path).alias("path_length"),
        )
        .agg(
            F.when(F.bool_or(F.col("verdict") == BLOCK), BLOCK)
            .otherwise(ALLOW)
            .alias("value")
        )
    )


def _candidate_keys(max_labels: int, path_lengths: list[int]) -> Column:
    """Return the rule keys that could match ``host`` and ``path``, highest precedence first.

    Candidates are bounded by the rules' host depth and path lengths, regardless of URL length.
    """
    host, path = F.col("host"), F.col("path")

    def build_host_suffixes(labels: Column) -> Column:
        depths = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max_labels)))
        return F.transform(
            depths, lambda depth: F.array_join(F.slice(labels, -depth, depth), ".")
        )

    def append_path_prefixes(suffix: Column) -> Column:
        def build_candidate(length: Column) -> Column:
            key = F.concat(suffix, F.left(path, length)).alias("key")
            return F.struct(F.length(suffix) + length, F.length(suffix), key)

        return F.transform(
            F.filter(F.lit(path_lengths), lambda n: n <= F.length(path)),
            build_candidate,
        )

    candidates = F.flatten(
        F.transform(
            let(F.split(host, r"\."), build_host_suffixes), append_path_prefixes
        )
    )
    return F.sort_array(candidates, asc=False)["key"]


def _match_by_digest_array(
    pages: DataFrame, keys: Column, entries: DataFrame
) -> tuple[DataFrame, str]:
    match_col = unused_column_name(pages)
    hashed_keys = F.transform(keys, lambda key: F.struct(F.xxhash64(key), key))
    probe = partial(_lookup_first_match, DigestFiles.publish(entries))
    schema = f"{match_col} struct<key: string, value: string>"
    return with_batch_columns(pages, hashed_keys, probe, schema), match_col


def _lookup_first_match(files: DigestFiles, candidates: pa.ListArray) -> list[pa.Array]:
    digests, keys = candidates.flatten().flatten()
    positions, values = files.open().probe(digests.to_numpy(), keys)
    order = np.argsort(positions)
    candidate_rows = arrays.offsets_to_group_ids(
        arrays.offsets_of(candidates.value_lengths().to_numpy())
    )
    rows, first_indices = np.unique(candidate_rows[positions[order]], return_index=True)
    match_indices = np.full(len(candidates), -1)
    match_indices[rows] = order[first_indices]
    matches = pa.StructArray.from_arrays(
        [keys.take(positions), values], ["key", "value"]
    )
    return [matches.take(pa.array(match_indices, mask=match_indices < 0))]


def _match_by_join(
    pages: DataFrame, keys: Column, entries: DataFrame
) -> tuple[DataFrame, str]:
    host_paths = pages.select("host", "path").distinct()
    best_matches = (
        host_paths.select("host", "path", F.posexplode(keys).alias("nth", "key"))
        .join(entries, "key")
        .groupBy("host", "path")
        .agg(*(F.min_by(column, "nth").alias(column) for column in ("key", "value")))
    )
    return left_join_lookup(
        pages, best_matches, {"host": F.col("host"), "path": F.col("path")}
    )
