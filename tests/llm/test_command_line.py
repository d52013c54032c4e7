"""Tests for running a corpus job by name from the CLI."""

import pytest
from pyspark.errors import AnalysisException

from fareweather.llm.__main__ import main
from tests.llm.corpus import collect_by_id, create_texts_df, generate_text


def test_job_saves_full_result_and_fails_if_output_exists(spark, tmp_path):
    create_texts_df(spark, [generate_text(1), "too short", None]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    argv = ["document_quality", "--data", str(tmp_path), "--save", f"{tmp_path}/judged"]
    main(argv)
    with pytest.raises(AnalysisException, match="already exists"):
        main(argv)
    assert collect_by_id(spark.read.parquet(f"{tmp_path}/judged"), "kept") == [
        True,
        False,
        False,
    ]


def test_job_cleans_up_intermediate_tables(spark, tmp_path, stored_tables):
    create_texts_df(
        spark, [generate_text(1), generate_text(2), generate_text(1)]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    tables_before = stored_tables()
    main(
        [
            "near_duplicate_documents",
            "--data",
            str(tmp_path),
            "--save",
            f"{tmp_path}/groups",
        ]
    )
    assert stored_tables() == tables_before
    assert collect_by_id(spark.read.parquet(f"{tmp_path}/groups"), "component_id") == [
        0,
        1,
        0,
    ]
