"""Tests for readers, writers and table storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fareweather.sources import archive, delimited, json_rows, scratch
from fareweather.sources.literal import lookup_from_rows
from fareweather.sources.parquet import read_partitioned, write_partitioned
from fareweather.sources.versioned import (
    MergeOnReadTable,
    MergeTable,
    ManifestLog,
    read_current,
)
from tests.compare import assert_rows, get_physical_plan, create_df

CSV_SCHEMA = (
    StructType().add("id", "integer").add("name", "string").add("size", "double")
)
KEY_VALUE_SCHEMA = StructType().add("key", "integer").add("value", "string")


def test_csv_reader_maps_columns_by_position_and_tolerates_malformed_rows(
    spark, tmp_path
):
    # The malformed lines are synthetic test data.
    lines = ["x,y", "1,a,1.5", "", "  ", ",,", "two,NULL,2", "3"]
    lines += ['"4","a,""b""",4,extra', "#5, a\\b ,"]
    (tmp_path / "one.csv").write_text("\r\n".join(lines))
    (tmp_path / "two.csv").write_text("9,header,9\n1,a,1.5\n")
    assert_rows(
        delimited.read_csv(spark, str(tmp_path), CSV_SCHEMA),
        [
            (1, "a", 1.5),
            (1, "a", 1.5),
            (None, None, None),
            (None, "NULL", 2.0),
            (3, None, None),
            (4, 'a,"b"', 4.0),
            (None, " a\\b ", None),
        ],
    )


@pytest.mark.parametrize("start", ["1,a,1.5", '1,"a",1.5'])
def test_very_wide_csv_row_is_truncated_to_schema(spark, tmp_path, start):
    (tmp_path / "wide.csv").write_text(f"header\n{start}" + "," * 1_000_001)
    assert_rows(delimited.read_csv(spark, str(tmp_path), CSV_SCHEMA), [(1, "a", 1.5)])
    cells_df = delimited.split_lines(
        archive.read_numbered_lines(spark, str(tmp_path)), CSV_SCHEMA
    )
    assert_rows(cells_df.select("id", "ragged"), [("1", True)])


def test_tabs_and_carriage_returns_parse_identically_from_files_and_archives(
    spark, tmp_path
):
    # The malformed lines are synthetic test data.
    (tmp_path / "in.csv").write_bytes(
        'h\n\t\n1,a\rb,2\r\n \r\n2,Āé\0,3\n3,"open,4'.encode()
    )
    expected = [
        (None, None, None),
        (1, "a\rb", 2.0),
        (2, "Āé\0", 3.0),
        (3, '"open', 4.0),
    ]
    lines_df = archive.read_numbered_lines(spark, str(tmp_path / "in.csv"))
    restored_path = archive.restore_csv_files(
        lines_df, CSV_SCHEMA, str(tmp_path / "out")
    )
    for path in (str(tmp_path / "in.csv"), restored_path):
        assert_rows(delimited.read_csv(spark, path, CSV_SCHEMA), expected)
    non_blank_df = delimited.split_lines(lines_df, CSV_SCHEMA).filter("NOT blank")
    assert_rows(non_blank_df.select(*delimited.cast_cells(CSV_SCHEMA)), expected)


def test_json_reader_keeps_rows_with_duplicate_keys_or_oversized_values(
    spark, tmp_path
):
    (tmp_path / "keys.json").write_text(
        '{"m":{"id":1,"id":2},"data":[[{"k":1,"k":2},"a"]]}'
    )
    (tmp_path / "huge.json").write_text(
        f'{{"data": [["{"x" * 21_000_000}", "b"], ["y", "c"]]}}'
    )
    df = scratch.materialize(
        json_rows.explode_data_rows(json_rows.read_documents(spark, str(tmp_path)))
    )
    assert_rows(df.select(json_rows.field_at("row", 1)), [("a",), ("b",), ("c",)])
    with pytest.raises(Exception, match="position 0 in huge.json is too long"):
        df.select(json_rows.field_at("row", 0)).collect()


def test_lines_are_numbered_across_input_splits_and_fully_restored(
    spark, setting, tmp_path
):
    setting("spark.sql.files.maxPartitionBytes", 512)
    files = {
        name: [f"{n},{name},0.5" if n % 7 else "" for n in range(1, 300)]
        for name in "ab"
    }
    (tmp_path / "in").mkdir()
    for name, lines in files.items():
        (tmp_path / "in" / name).write_text("\n".join(lines))

    lines_df = archive.read_numbered_lines(spark, str(tmp_path / "in"))
    expected = [
        (name, i, line) for name in files for i, line in enumerate(files[name], 1)
    ]
    assert_rows(lines_df, expected)

    restored_path = archive.restore_csv_files(
        lines_df.repartition(5), CSV_SCHEMA, str(tmp_path / "out")
    )
    rows = [(i, name, 0.5) for name, i, line in expected if line and i > 1]
    assert_rows(delimited.read_csv(spark, restored_path, CSV_SCHEMA), rows)


def test_malformed_json_file_does_not_affect_other_files(spark, tmp_path):
    # The malformed files are synthetic test data.
    documents = [
        '{"data": [["a", 2], [],\n [null, "b"], "text"]}',
        '{"data": [["c", 3]]',
        "[]",
        "{}",
    ]
    for i, document in enumerate(documents):
        (tmp_path / f"{i}.json").write_text(document)
    df = json_rows.explode_data_rows(json_rows.read_documents(spark, str(tmp_path)))
    fields_df = df.select(
        "row_index", json_rows.field_at("row", 0), json_rows.field_at("row", 1)
    )
    assert_rows(
        fields_df, [(0, "a", "2"), (1, None, None), (2, None, "b"), (3, None, None)]
    )


@pytest.mark.parametrize(
    "rows", [[(1, None)], [(None, "a")], [(1,)], [(1, "a"), (1, "b")]]
)
def test_lookup_rejects_nulls_missing_fields_and_duplicate_keys(spark, rows):
    with pytest.raises(ValueError):
        lookup_from_rows(spark, rows, KEY_VALUE_SCHEMA)


@pytest.mark.parametrize("rows", [[], [(1, "a")]])
def test_lookup_uses_declared_schema(spark, rows):
    lookup_df = lookup_from_rows(spark, rows, "key int, value string")
    assert lookup_df.dtypes == [("key", "int"), ("value", "string")]
    assert_rows(lookup_df, rows)


def test_overwrite_removes_stale_partitions_and_preserves_types(
    spark, setting, tmp_path
):
    setting("spark.sql.sources.partitionOverwriteMode", "dynamic")
    path = str(tmp_path)
    rows = [(1, "01"), (2, None), (3, "a/b")]
    original_conf = spark.conf.getAll
    write_partitioned(create_df(spark, KEY_VALUE_SCHEMA, [(0, "old")]), path, ["value"])
    write_partitioned(create_df(spark, KEY_VALUE_SCHEMA, rows), path, ["value"])
    stored_df = read_partitioned(spark, path, KEY_VALUE_SCHEMA)
    assert_rows(stored_df, rows)
    assert "PartitionFilters: [isnotnull(value" in get_physical_plan(
        stored_df.filter("value = '01'")
    )
    assert spark.conf.getAll == original_conf


def test_skewed_partition_is_split_and_small_partition_has_one_file(
    spark, setting, tmp_path
):
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64KB")
    key = F.when(F.col("id") % 1000 > 0, 0).otherwise(1)
    skewed_df = spark.range(200_000, numPartitions=8).withColumn("key", key)
    write_partitioned(skewed_df, str(tmp_path), ["key"])
    file_counts = [len(list(tmp_path.glob(f"key={key}/*.parquet"))) for key in (0, 1)]
    assert file_counts[0] > 3 and file_counts[1] == 1


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = scratch.materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert scratch.get_checkpoint_dir(spark).removeprefix("file:") in file


def test_only_materialized_tables_can_be_released(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    external_df = spark.read.parquet(str(tmp_path / "given"))
    materialized_df = scratch.materialize(spark.range(3))
    table_dir = Path(materialized_df.inputFiles()[0].removeprefix("file:")).parent
    scratch.release(external_df, materialized_df.filter("id > 0"))
    assert external_df.count() == materialized_df.count() == 3
    scratch.release(materialized_df)
    assert not table_dir.exists()


def test_merge_on_read_table_appends_and_compacts_at_threshold(spark, tmp_path):
    table = MergeOnReadTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, compact_at=3)
    folder_counts, expected = [], {}
    for changes in ({1: "a", 2: "b"}, {2: None}, {1: "A", 3: "c"}, {3: "C"}):
        table.upsert(create_df(spark, KEY_VALUE_SCHEMA, list(changes.items())), ["key"])
        expected |= changes
        assert_rows(read_current(spark, str(tmp_path)), list(expected.items()))
        folder_counts.append(len(ManifestLog(spark, str(tmp_path)).current().folders))
    assert folder_counts == [1, 2, 1, 2]


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_explicit_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


class TestMergeTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        table = MergeTable(
            spark, str(tmp_path), KEY_VALUE_SCHEMA, F.floor(F.col("key") / 10)
        )
        table.upsert(
            create_df(spark, KEY_VALUE_SCHEMA, [(1, "a"), (2, "b"), (11, "c")]), ["key"]
        )
        return table

    def test_upsert_rewrites_only_affected_partitions(self, spark, tmp_path, table):
        snapshot_df = table.read()
        unaffected_files = table.read(["1"]).inputFiles()
        table.upsert(create_df(spark, KEY_VALUE_SCHEMA, [(2, "B"), (21, "d")]), ["key"])
        assert_rows(
            read_current(spark, str(tmp_path)),
            [(1, "a"), (2, "B"), (11, "c"), (21, "d")],
        )
        assert table.read(["1"]).inputFiles() == unaffected_files
        assert_rows(snapshot_df, [(1, "a"), (2, "b"), (11, "c")])

    def test_failed_write_leaves_table_unchanged(self, table):
        failing_df = table.read().withColumn(
            "value", F.raise_error("stop").cast("string")
        )
        with pytest.raises(Exception, match="stop"):
            table.replace(table.parts(), failing_df)
        assert_rows(table.read(), [(1, "a"), (2, "b"), (11, "c")])

    def test_replace_rejects_rows_in_retained_partitions(self, spark, table):
        with pytest.raises(ValueError, match="not being replaced"):
            table.replace(["0"], create_df(spark, KEY_VALUE_SCHEMA, [(12, "x")]))

    def test_only_unreferenced_folders_are_eligible_for_expiry(
        self, spark, tmp_path, table
    ):
        manifest_log, (initial_dir,) = (
            ManifestLog(spark, str(tmp_path)),
            (tmp_path / "data").iterdir(),
        )
        table.upsert(create_df(spark, KEY_VALUE_SCHEMA, [(1, "A")]), ["key"])
        assert manifest_log.superseded(keep=1) == []
        table.upsert(create_df(spark, KEY_VALUE_SCHEMA, [(11, "C")]), ["key"])
        assert list(map(Path, manifest_log.superseded(keep=1))) == [initial_dir]
        assert manifest_log.superseded(keep=2) == []

    def test_commit_rejects_stale_base_version(self, spark, tmp_path, table):
        manifest_log = ManifestLog(spark, str(tmp_path))
        base_version = manifest_log.current()
        table.upsert(create_df(spark, KEY_VALUE_SCHEMA, [(1, "A")]), ["key"])
        with pytest.raises(FileExistsError):
            manifest_log.commit(base_version, {})
