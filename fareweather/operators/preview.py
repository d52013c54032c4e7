"""Preview several tables in a single DataFrame."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareweather.sources.literal import table_from_rows

PREVIEW_ROWS = 5


def preview(tables: Mapping[str, DataFrame], num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return each table's first ``num_rows`` rows as ``table_name``, ``row_no`` and ``row_json``.

    Rows are collected eagerly with ``take``, which stops scanning splits once it has enough. A
    ``limit`` inside a larger plan would open every split of the table.
    """
    json_col = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    rows = [
        (name, row_no, row_json)
        for name, table in tables.items()
        for row_no, (row_json,) in enumerate(
            table.select(json_col).take(num_rows), start=1
        )
    ]
    spark = next(iter(tables.values())).sparkSession
    return table_from_rows(
        spark, rows, "table_name string, row_no int, row_json string"
    )
