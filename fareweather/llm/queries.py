"""Queries that run each corpus operator with production settings on a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareweather.llm.bpe import Vocabulary, encode_texts
from fareweather.llm.columns import word_count
from fareweather.llm.line_templates import dedup_lines
from fareweather.llm.mixing import MixConfig, allocate_copies
from fareweather.llm.quality import apply_quality_rules
from fareweather.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from fareweather.llm.simhash import SimHash, near_duplicate_groups
from fareweather.llm.top_k import SearchConfig, top_k_by_inner_product
from fareweather.llm.toxicity import ClassifierChain, score_toxicity, train_chain
from fareweather.llm.url_filter import ALLOW, BLOCK, RULE_SCHEMA, filter_urls
from fareweather.llm.webpages.extraction import extract_main_text, train_extractor
from fareweather.sources.literal import table_from_rows
from fareweather.sources.scratch import materialize

SOURCE_MIX = MixConfig(weights=(3, 1, 2), total=1.5, max_copies=2)
NEAR_DUPLICATE_CONFIG = SimHash(shingle_words=3, max_distance=3)
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_session(spark: SparkSession) -> None:
    """Set a small Arrow batch size for the rest of the session, unless one is already configured.

    Each batch of texts is copied several times off-heap, so Spark's default size needs about 300 MB
    of off-heap memory per task. Jobs call this; operators do not modify the session config.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "4MB")


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Prepare the session and read a full Parquet table from ``data_dir``."""
    prepare_session(spark)
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def train_toxicity_chain(spark: SparkSession, data_dir: str) -> ClassifierChain:
    """Train a classifier chain that predicts ``junk`` (labelled low quality), then ``toxic``."""
    labels = read_corpus_table(spark, data_dir, "labels").withColumn(
        "junk", 1 - F.col("quality")
    )
    return train_chain(
        read_corpus_table(spark, data_dir, "documents"), labels, ("junk", "toxic")
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's junk and toxicity probabilities and whether it is flagged as toxic."""
    return score_toxicity(
        _read_document_texts(spark, data_dir), train_toxicity_chain(spark, data_dir)
    ).drop("text")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts, failed rules and ``kept`` flag.

    ``base_failed`` flags documents with fewer than ten words or over 20% in repeated n-grams.
    """
    base_rules = F.lit(["n_words", "repeated_word_share"])
    return apply_quality_rules(_read_document_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def source_mix(
    spark: SparkSession, data_dir: str, mix: MixConfig = SOURCE_MIX
) -> DataFrame:
    """Return how many words each document adds to the mix, with its source's size and target."""
    docs = read_corpus_table(spark, data_dir, "documents")
    word_counts_df = materialize(
        docs.select("doc_id", "source", word_count().alias("words"))
    )
    return allocate_copies(
        word_counts_df, mix, size=F.col("words"), identity=["doc_id"]
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        "source",
        "copies",
        "inclusion",
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main content as plain text, with its length in code points."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    extracted_df = extract_main_text(pages, train_extractor(pages)).drop("html")
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def documents_without_recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove recurring lines from each document and report their line numbers and templates."""
    return dedup_lines(_read_document_texts(spark, data_dir), explain=True).select(
        "doc_id",
        "text",
        F.size("dropped_lines").cast("long").alias("n_dropped"),
        _join_with_commas(F.col("dropped_lines")).alias("dropped_lines"),
        F.array_join("templates", "\n").alias("templates"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(
        _read_document_texts(spark, data_dir), NEAR_DUPLICATE_CONFIG
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, along with the matching rule."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return filter_urls(pages, table_from_rows(spark, URL_RULES, RULE_SCHEMA)).drop(
        "url"
    )


def document_token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    vocabulary = Vocabulary.load(RANK_FILE, tokenizer_dir)
    return encode_texts(
        _read_document_texts(spark, data_dir), vocabulary, round_trip=True
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(_join_with_commas(F.col("token_ids")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected secrets as ``kind:start:end`` spans, with counts by kind.

    ``base_sha256`` is the digest of the span list restricted to the kinds in ``SECRET_PATTERNS``.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def count_by_kind(kind: str) -> Column:
        return F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        return _join_with_commas(
            F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end))
        )

    pattern_kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    return scan_secrets(_read_document_texts(spark, data_dir)).select(
        "doc_id",
        *map(count_by_kind, pattern_kinds),
        F.sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_by_kind("strong"),
        count_by_kind("weak"),
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, query_every: int = 100
) -> DataFrame:
    """Return the ten nearest neighbours of each query vector by inner product, excluding itself.

    Query vectors are those whose id is divisible by ``query_every``.
    """
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % query_every == 0)
    return top_k_by_inner_product(queries, vectors, SearchConfig(k=10, scale=1024))


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _join_with_commas(values: Column) -> Column:
    return F.array_join(values.cast("array<string>"), ",")
