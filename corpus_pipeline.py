"""Five-stage pipeline that converts raw documents into training tokens.

Each stage consumes the full output of the previous one, and all but the last preserve the input
columns. Each result is materialized to shared storage before the next stage reads it, so losing an
executor only recomputes part of one stage. Empty input produces empty output at every stage.
"""

from __future__ import annotations

from argparse import ArgumentParser
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareweather.llm import queries
from fareweather.llm.bpe import Vocabulary, encode_texts
from fareweather.llm.line_templates import dedup_lines
from fareweather.llm.mixing import mix_sources
from fareweather.llm.simhash import drop_near_duplicates
from fareweather.llm.toxicity import drop_toxic
from fareweather.sources.filesystem import HadoopFolder
from fareweather.sources.scratch import materialize, noted_tables, release


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier chain trained on the labels in ``sf_dir``.

    Null text is treated as empty, and duplicate rows are all kept or all dropped.
    """
    return drop_toxic(docs, queries.train_toxicity_chain(spark, sf_dir))


def remove_recurring_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop lines with a recurring template, except in its first document; recompute ``n_chars``.

    Rows are kept even if all their lines are removed. Null text stays null, with a null length.
    """
    queries.prepare_session(spark)
    return dedup_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of near-duplicates.

    Null and blank texts form one group, identical rows count as duplicates, and null ids sort last.
    """
    queries.prepare_session(spark)
    return drop_near_duplicates(docs, queries.NEAR_DUPLICATE_CONFIG)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to approximate each source's target weight.

    Copies keep their id. Null is a separate source, and duplicate rows get the same copy count.
    """
    return mix_sources(docs, queries.SOURCE_MIX)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token ids and check that they decode back to the original.

    All rows are kept, and null or empty text yields no tokens. Extra columns are dropped.
    """
    queries.prepare_session(spark)
    texts = docs.select("doc_id", "text", "lang", "source")
    return encode_texts(
        texts, Vocabulary.load(queries.RANK_FILE), round_trip=True
    ).select(
        "doc_id",
        "lang",
        "source",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias(
            "round_trips"
        ),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_recurring_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, releasing intermediate tables once consumed."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with noted_tables() as scratch_tables:
            result = stage(spark, docs, sf_dir)
        stage_input, docs = docs, materialize(result)
        release(stage_input, *scratch_tables)
    return docs


def run_resumably(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Like ``run``, but checkpoint each stage to ``output`` and skip completed stages.

    The ``<stage>.done`` marker names the directory of a completed result. Each attempt writes to a
    new directory, so partial output is never read. Use a new ``output`` for different documents.
    """
    output_dir = HadoopFolder(spark, output)
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        marker = f"{name}.done"
        if not output_dir.has(marker):
            attempt_dir = f"{name}-{uuid4().hex}"
            with noted_tables() as scratch_tables:
                stage(spark, docs, sf_dir).write.parquet(f"{output}/{attempt_dir}")
            output_dir.create_text(marker, attempt_dir)
            release(*scratch_tables)
        docs = spark.read.parquet(f"{output}/{output_dir.read_text(marker)}")
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Turn documents into tokens, resuming a stopped run."
    )
    parser.add_argument(
        "--data", required=True, help="folder with documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the result of each stage"
    )
    args = parser.parse_args()
    run_resumably(SparkSession.builder.getOrCreate(), args.data, args.output)
