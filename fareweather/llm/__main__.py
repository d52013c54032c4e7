"""Run a corpus job on a directory of Parquet tables and save the full result."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from fareweather.llm import queries
from fareweather.sources.scratch import noted_tables, release

JOBS = (
    queries.document_toxicity,
    queries.document_quality,
    queries.source_mix,
    queries.page_main_text,
    queries.documents_without_recurring_lines,
    queries.near_duplicate_documents,
    queries.page_url_verdicts,
    queries.document_token_digests,
    queries.document_secrets,
    queries.nearest_embeddings,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named job. An existing output directory is never overwritten."""
    parser = ArgumentParser(prog="python -m fareweather.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        command = commands.add_parser(job.__name__, help=job.__doc__.splitlines()[0])
        command.set_defaults(job=job)
        command.add_argument("--data", required=True, help="folder of corpus tables")
        command.add_argument(
            "--save", required=True, help="new Parquet folder for the result"
        )
    args = parser.parse_args(argv)
    with noted_tables() as scratch_tables:
        args.job(SparkSession.builder.getOrCreate(), args.data).write.parquet(args.save)
    release(*scratch_tables)


if __name__ == "__main__":
    main()
