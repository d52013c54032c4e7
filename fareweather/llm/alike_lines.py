"""Similarity join for lines in the same leaf that differ in a few tokens, at any position.

Two lines that differ in at most ``slack`` positions match in at least one of ``slack + 1`` blocks
and share one of their ``slack + 1`` rarest tokens. Lines are therefore bucketed by block, or by
rare token when a block's bucket is too large. Each line is first compared, token by token, with the
earliest line in each of its buckets. Only unresolved lines are compared with the other members.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareweather.operators.joins import materialize_lookup
from fareweather.sources.scratch import materialize

TOKEN_BYTES = 4
# Blocks with more wordings are bucketed by rare token instead. Affects performance, not recall.
_LARGE_BUCKET_THRESHOLD = 16


def find_recurring_wordings(
    lines: DataFrame,
    *,
    leading_tokens: int,
    min_similarity: float,
    min_constants: int,
    min_documents: int,
    min_evidence: int,
) -> DataFrame:
    """Return one row per recurring ``wording``, counting documents that contain similar lines.

    ``lines`` has ``key``, ``leaf``, ``wording``, ``n_tokens`` and ``tokens`` (packed token hashes,
    with zero for a variable value). In the result, ``places`` lists the positions where a similar
    line differs, and ``first`` is an earlier document with a similar line, falling back to the
    wording's own first document.
    """
    n_tokens = F.col("n_tokens")
    max_mismatches = n_tokens - F.ceil(
        n_tokens * F.lit(min_similarity).cast("decimal(10, 9)")
    )
    lines = lines.withColumn("slack", max_mismatches.cast("int"))
    # Any template with this many documents counts as recurring, so there is no need to track more.
    max_documents = max(min_documents, ceil(min_evidence / max(min_constants, 1)), 1)
    wordings = materialize(
        _aggregate_wordings(
            _filter_lines_sharing_block(lines, leading_tokens), max_documents
        )
    )
    members = materialize(_assign_buckets(wordings, leading_tokens))

    def find_recurring(probes: DataFrame, candidates: DataFrame) -> DataFrame:
        pairs = probes.join(candidates, "bucket").filter(
            F.col("wording") != F.col("other")
        )
        matches = _verify_candidate_pairs(
            pairs.select("wording", "other").distinct(), wordings
        )
        return (
            matches.filter(F.col("n_constants") >= min_constants)
            .withColumn("holder", F.explode("holders"))
            .groupBy("wording", "own")
            .agg(
                F.count_distinct("holder").alias("documents"),
                F.min("holder").alias("first"),
                F.max(F.struct("n_constants", "places")).alias("best"),
            )
            .filter(F.col("documents") >= min_documents)
            .filter(F.col("documents") * F.col("best.n_constants") >= min_evidence)
        )

    earliest = members.groupBy("bucket").agg(
        F.min(F.struct("own", "wording"))["wording"].alias("other")
    )
    resolved = materialize(
        find_recurring(members, earliest).filter(F.col("first") != F.col("own"))
    )
    remaining = find_recurring(
        members.join(resolved, "wording", "anti"),
        members.select("bucket", F.col("wording").alias("other")),
    )
    return resolved.union(remaining).select(
        "wording", F.col("first.key").alias("first"), "best.places"
    )


def _slice_tokens(start: Column, end: Column) -> Column:
    return F.col("tokens").substr(start * TOKEN_BYTES + 1, (end - start) * TOKEN_BYTES)


def _explode_blocks(lines: DataFrame, leading_tokens: int) -> DataFrame:
    """Explode each line with ``slack > 0`` into ``slack + 1`` blocks after its leading tokens."""
    prefix_len = F.least("n_tokens", F.lit(leading_tokens))
    block_idx = F.col("nth")

    def block_start(idx: Column) -> Column:
        return prefix_len + (
            idx.cast("long") * (F.col("n_tokens") - prefix_len) / (lines.slack + 1)
        ).cast("int")

    block_hash = F.xxhash64(
        "leaf",
        block_idx,
        _slice_tokens(block_start(block_idx), block_start(block_idx + 1)),
    )
    return (
        lines.filter(F.col("slack") > 0)
        .withColumn("nth", F.explode(F.sequence(F.lit(0), "slack")))
        .withColumn("block", block_hash)
    )


def _filter_lines_sharing_block(lines: DataFrame, leading_tokens: int) -> DataFrame:
    """Keep lines that share a block with a different wording in the same leaf."""
    blocks = _explode_blocks(lines, leading_tokens).select("wording", "block")
    shared_blocks = (
        blocks.groupBy("block")
        .agg((F.min("wording") != F.max("wording")).alias("shared"))
        .filter("shared")
    )
    candidates = (
        blocks.join(materialize_lookup(shared_blocks.select("block")), "block")
        .select("wording")
        .distinct()
    )
    return lines.join(materialize_lookup(candidates), "wording")


def _aggregate_wordings(lines: DataFrame, max_documents: int) -> DataFrame:
    """Return one row per wording, with ``unpacked`` tokens and earliest documents (``holders``)."""
    doc_sort_key = F.struct(F.col("key").isNull().alias("last"), "key")

    def unpack_token(position: Column) -> Column:
        packed = _slice_tokens(position, position + 1)
        return F.when(packed == F.lit(bytes(TOKEN_BYTES)), 0).otherwise(F.hash(packed))

    return (
        lines.withColumn("holder", doc_sort_key)
        .withColumn(
            "rank", F.dense_rank().over(Window.partitionBy("wording").orderBy("holder"))
        )
        .filter(F.col("rank") <= max_documents)
        .groupBy("wording", "leaf", "n_tokens", "slack")
        .agg(
            F.first("tokens").alias("tokens"),
            F.sort_array(F.collect_set("holder")).alias("holders"),
        )
        .withColumn(
            "unpacked",
            F.transform(F.sequence(F.lit(0), F.col("n_tokens") - 1), unpack_token),
        )
        .withColumn("own", F.col("holders")[0])
    )


def _assign_buckets(wordings: DataFrame, leading_tokens: int) -> DataFrame:
    """Return one row per wording and bucket, such that any two similar wordings share a bucket."""
    blocks = _explode_blocks(wordings, leading_tokens).select("wording", "own", "block")
    sizes = blocks.groupBy("block").count().filter(F.col("count") > 1)
    blocks = blocks.join(materialize_lookup(sizes), "block")
    is_large = F.col("count") > _LARGE_BUCKET_THRESHOLD
    large_bucket_wordings = wordings.join(blocks.filter(is_large), "wording", "semi")
    block_buckets = blocks.filter(~is_large).select(
        "wording", "own", F.col("block").alias("bucket")
    )
    return block_buckets.union(
        _bucket_by_rare_tokens(
            materialize(large_bucket_wordings.drop("tokens", "holders"))
        )
    )


def _bucket_by_rare_tokens(wordings: DataFrame) -> DataFrame:
    """Bucket each wording by its ``slack + 1`` rarest tokens, skipping those unique to it."""
    tokens = wordings.select(
        "*", F.posexplode("unpacked").alias("place", "token")
    ).withColumn("bucket", F.xxhash64("leaf", "place", "token"))
    shared_buckets = tokens.groupBy("bucket").count().filter(F.col("count") > 1)
    sorted_buckets = F.sort_array(F.collect_list(F.struct("count", "bucket")))["bucket"]
    n_unique = F.col("n_tokens") - F.count("*").cast("int")
    rarest_buckets = F.slice(
        sorted_buckets, 1, F.greatest(F.col("slack") + 1 - n_unique, F.lit(0))
    )
    return (
        tokens.join(materialize_lookup(shared_buckets), "bucket")
        .groupBy("wording", "own", "n_tokens", "slack")
        .agg(rarest_buckets.alias("rarest"))
        .select("wording", "own", F.explode("rarest").alias("bucket"))
    )


def _verify_candidate_pairs(pairs: DataFrame, wordings: DataFrame) -> DataFrame:
    """Keep pairs within ``slack``, with mismatch positions, shared constant count and documents."""
    candidates = wordings.select("wording", "unpacked", "holders").toDF(
        "other", "theirs", "also"
    )
    left, right = F.col("unpacked"), F.col("theirs")
    mismatches = F.filter(
        F.sequence(F.lit(0), F.size(left) - 1), lambda i: left[i] != right[i]
    )
    constants = F.filter(left, lambda token, i: (token != 0) & (token == right[i]))
    return (
        pairs.join(wordings, "wording")
        .join(candidates, "other")
        .withColumns({"places": mismatches, "n_constants": F.size(constants)})
        .filter(F.size("places") <= F.col("slack"))
        .withColumn("holders", F.concat("holders", "also"))
        .select("wording", "own", "places", "n_constants", "holders")
    )
