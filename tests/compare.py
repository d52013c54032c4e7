"""Helpers for creating small DataFrames and comparing results regardless of row order."""

from __future__ import annotations

import math
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fareweather.crosscheck import duckdb_sql


def create_df(
    spark: SparkSession, schema: StructType | str, rows: list[tuple | dict]
) -> DataFrame:
    """Create a DataFrame with the given schema from tuples or dicts."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(spark_schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def get_physical_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and count the shuffle records written. Requires AQE to be disabled."""

    def sum_shuffle_records(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_records = metric.get().value() if metric.isDefined() else 0
        return node_records + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def run_duckdb_query(data_dir: str, query_name: str) -> pa.Table:
    """Run the named SQL file in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.read_parquet(str(files)).create_view(table_path.stem)
        return connection.sql(duckdb_sql(query_name)).to_arrow_table()


def collect_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_rows(actual: DataFrame | pa.Table, expected: list[tuple]) -> None:
    """Assert that rows match as multisets, with float tolerance for summation order. NaN equals NaN."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = sorted(expected, key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}: {actual_rows[:9]}"
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"


def assert_matches_sql(
    result: DataFrame | pa.Table, data_dir: str, query_name: str
) -> None:
    """Assert that column names, types and rows match the output of the named SQL file."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_duckdb_query(data_dir, query_name)
    assert actual.schema.names == expected.schema.names, (
        actual.schema,
        expected.schema,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert_rows(actual, collect_sorted_rows(expected))


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    return left == right


def _sort_key(row: tuple) -> tuple:
    """Build a key that sorts by non-float values first, so float error does not reorder rows."""
    exact_keys = [
        (0,) if value is None else (1,) if isinstance(value, float) else (2, value)
        for value in row
    ]
    float_keys = [
        (1, 0.0) if math.isnan(value) else (0, round(value, 7))
        for value in row
        if isinstance(value, float)
    ]
    return exact_keys, float_keys
