"""Read JSON exports whose ``data`` field is an array of positional rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareweather.operators.columns import with_computed

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_fault",
}
_STRING_TAIL_PATTERN = r'(?:[^"\\]++|\\.)*+"'
_KEY_OR_STRING_PATTERN = rf'"(?:((?:[^"\\]++|\\.)*+)"(?=\s*:)|{_STRING_TAIL_PATTERN})'
# Spark's parser rejects the entire file if any string exceeds 20 million UTF-16 code units.
# Strings are truncated to this many characters first; accessing a truncated value raises an error.
_MAX_VALUE_LENGTH = 9_999_999
_STRING_PREFIX_PATTERN = rf'("(?:[^"\\]|\\u\w{{4}}|\\.){{0,{_MAX_VALUE_LENGTH}}}+)'


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read files in parallel, returning one row per file with ``file_name`` and ``body``."""
    files_df = spark.read.text(path, wholetext=True)
    return files_df.select("_metadata.file_name", F.col("value").alias("body"))


def explode_data_rows(documents_df: DataFrame) -> DataFrame:
    """Explode ``data`` into ``file_name``, ``row_index`` and ``row`` (an array of strings).

    ``row`` is null for non-array elements. Documents that are invalid JSON or lack ``data`` produce
    no rows. Duplicate keys are allowed, and oversized values never cause a file to be dropped.
    """
    body = F.col("body")
    # Parsers ignore text after the first JSON value. Detect it by wrapping the body in an array
    # and checking the length with and without an extra element.
    lengths = (
        F.json_array_length(F.concat(F.lit("["), body, F.lit(end)))
        for end in ("]", ",0]")
    )
    valid_df = documents_df.filter((next(lengths) == 1) & (next(lengths) == 2))
    truncated = F.regexp_replace(
        body, _STRING_PREFIX_PATTERN + _STRING_TAIL_PATTERN, '$1"'
    )
    # Blank all strings except keys so that a string starting with "[" is not mistaken for an array.
    masked = F.regexp_replace(body, _KEY_OR_STRING_PATTERN, '"$1"')
    parsed_df = with_computed(
        valid_df,
        body=truncated,
        full=_parse_json_body(body),
        bare=_parse_json_body(masked),
    )
    elements = F.arrays_zip(
        F.col("full.data").alias("text"), F.col("bare.data").alias("shape")
    )
    values = F.from_json("element.text", "array<string>")
    return (
        parsed_df.filter(F.isnull("full._fault"))
        .select("file_name", F.posexplode(elements).alias("row_index", "element"))
        .withColumn("row", F.when(F.col("element.shape").startswith("["), values))
        .drop("element")
    )


def field_at(row_col: str, position: int) -> Column:
    """Return the string at a zero-based position in a row from ``explode_data_rows``.

    The result is null if the row is too short or is not an array. Values of ten million characters
    or more cannot be read and raise an error that includes the file name.
    """
    value = F.get(row_col, position)
    error_message = F.format_string(
        f"position {position} in %s is too long to read", "file_name"
    )
    is_truncated = F.octet_length(value) >= _MAX_VALUE_LENGTH
    return F.when(is_truncated, F.raise_error(error_message)).otherwise(value)


def _parse_json_body(body: Column) -> Column:
    return F.from_json(body, "data array<string>, _fault string", _STRICT_JSON_OPTIONS)
