"""Row count and missing value checks for the star schema, with diagnostic reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareweather import schemas
from fareweather.functions import values
from fareweather.operators import checks
from fareweather.period import STUDY_MONTH, Period
from fareweather.plans.star.builders import build_star_from_sources
from fareweather.plans.star.hours import build_times
from fareweather.plans.star.jobs import expected_row_counts
from fareweather.plans.star.staging import RawInputs
from fareweather.sources.scratch import materialize
from fareweather.sources.tables import SourceTables


def quality_gate(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_MONTH,
    enforce: bool = False,
) -> DataFrame:
    """Check that the star schema covers every hour of the period and has no nulls or NaNs.

    The report includes every check. With ``enforce``, failures raise a ``QualityError`` that
    lists the failed checks.
    """
    star = build_star_from_sources(SourceTables(spark, data_dir), period)
    report = checks.build_check_report(
        checks.summarise_tables(star._asdict()), expected_row_counts(period)
    )
    if enforce:
        report = materialize(report)
        checks.enforce(report)
    return report


def check_row_count(
    spark: SparkSession, data_dir: str, period: Period = STUDY_MONTH
) -> DataFrame:
    """Check only that every hour of the period has a reading, without scanning trips."""
    times = build_times(SourceTables(spark, data_dir).readings(), period)
    report = checks.build_check_report(
        checks.summarise_tables({"times": times}), expected_row_counts(period)
    )
    return report.filter(F.col("check_name") == "row_count")


def check_no_missing(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_MONTH,
    columns: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Check only for nulls and NaNs. Suitable for a period that is still in progress.

    ``columns`` limits the check to given tables and columns, such as ``{"trips": ["vendor_id"]}``.
    """
    tables = build_star_from_sources(SourceTables(spark, data_dir), period)._asdict()
    if columns:
        tables = {
            name: tables[name].select(*column_names)
            for name, column_names in columns.items()
        }
    return checks.build_check_report(checks.summarise_tables(tables), {})


def missing_per_column(
    spark: SparkSession, data_dir: str, period: Period = STUDY_MONTH
) -> DataFrame:
    """Report which star schema columns contain the nulls and NaNs that fail the quality gate."""
    return checks.summarise_columns(
        build_star_from_sources(SourceTables(spark, data_dir), period)._asdict()
    )


def row_count(
    spark: SparkSession, data_dir: str, period: Period = STUDY_MONTH
) -> DataFrame:
    """Count the rows in each star schema table."""
    star = build_star_from_sources(SourceTables(spark, data_dir), period)
    return checks.summarise_tables(star._asdict()).select("table_name", "row_count")


def missing_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each staged input, before the build drops any rows."""
    inputs = RawInputs.from_tables(SourceTables(spark, data_dir))
    return checks.summarise_tables(inputs.staged()).drop("measure_sum")


def is_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw readings that have missing values, with the affected column names."""
    missing_names = (
        F.when(values.is_missing(field), field.name) for field in schemas.READING_FILE
    )
    return (
        SourceTables(spark, data_dir)
        .readings()
        .filter(values.missing_cells(schemas.READING_FILE) > 0)
        .withColumn("missing_columns", F.concat_ws(",", *missing_names))
    )


def conditional_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's amounts with non-finite values replaced by null, as used in all sums."""
    amounts = (
        values.finite_or_null(name).alias(name) for name in schemas.AMOUNT_COLUMNS
    )
    return (
        SourceTables(spark, data_dir)
        .trips()
        .select("file_month", "vendor_id", *amounts)
    )
