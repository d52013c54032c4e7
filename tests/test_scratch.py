"""Tests for tracking and releasing materialized intermediate tables."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

from fareweather.operators.joins import materialize_lookup
from fareweather.sources.scratch import materialize, noted_tables, release


def test_releases_only_tables_created_in_same_context_and_thread(spark):
    existing_df = materialize(spark.range(2))
    with noted_tables() as outer_tables, ThreadPoolExecutor(1) as pool:
        lookup_df = materialize_lookup(existing_df)
        with noted_tables() as inner_tables:
            nested_df = materialize(lookup_df)
        other_thread_df = pool.submit(materialize, existing_df).result()
    result_df = materialize(nested_df)
    tables = existing_df, lookup_df, nested_df, other_thread_df, result_df
    files = [Path.from_uri(table.inputFiles()[0]) for table in tables]

    release(*inner_tables)
    assert [file.exists() for file in files] == [True, True, False, True, True]
    release(*outer_tables)
    assert [file.exists() for file in files] == [True, False, False, True, True]
    assert result_df.count() == 2
