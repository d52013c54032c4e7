"""Publish all four star schema tables as one atomic release, gated on data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareweather.functions.values import missing_cells
from fareweather.operators import checks
from fareweather.period import STUDY_MONTH, Period
from fareweather.plans.star.builders import StarSchema, StarConfig, build_star
from fareweather.plans.star.jobs import expected_row_counts
from fareweather.plans.star.staging import InputFiles, RawInputs
from fareweather.plans.star.store import PARTITION_COLUMN, read_table, write_table
from fareweather.sources.filesystem import HadoopFolder
from fareweather.sources.scratch import materialize_with_metrics, new_scratch_path
from fareweather.sources.tables import SourceTables
from fareweather.sources.versioned import ManifestLog

_COMPLETE = "complete=true"
_INCOMPLETE = "complete=false"


def publish_star(
    spark: SparkSession,
    files: InputFiles,
    root: str,
    rules: StarConfig = StarConfig(),
    enforce: bool = False,
) -> DataFrame:
    """Stage a release, separate its incomplete rows, and publish it if the quality checks pass.

    After publishing, rows with a null or NaN overwrite ``<root>/quarantine/<table>``. If a check
    fails or the build is interrupted, the previous release and its quarantine are unchanged.
    Returns row counts per table; with ``enforce``, a failed check raises ``QualityError`` instead.
    """
    manifest_log = ManifestLog(spark, root)
    base = manifest_log.current()
    release_folder = manifest_log.new_folder()
    complete: dict[str, DataFrame] = {}
    incomplete: dict[str, DataFrame] = {}

    def stage_table(name: str, table: DataFrame) -> DataFrame:
        """Partition by completeness in a single write, so the input files are parsed only once."""
        path = manifest_log.path(f"{release_folder}/{name}")
        flagged = table.withColumn("complete", missing_cells(table.schema) == 0)
        write_table(name, flagged, path, ["complete", PARTITION_COLUMN[name]])
        for partition in (_COMPLETE, _INCOMPLETE):
            HadoopFolder(spark, f"{path}/{partition}").create()
        complete[name] = read_table(spark, name, f"{path}/{_COMPLETE}")
        incomplete[name] = read_table(spark, name, f"{path}/{_INCOMPLETE}")
        return complete[name].unionByName(incomplete[name])

    build_star(RawInputs.from_files(spark, files), rules, keep=stage_table)

    expected_counts = expected_row_counts(rules.period)
    check_results = checks.with_check_status(
        checks.summarise_tables(complete), expected_counts
    )
    quarantine_counts = checks.summarise_tables(incomplete).select(
        "table_name", F.col("row_count").alias("quarantined_rows")
    )
    report, metrics = materialize_with_metrics(
        check_results.join(quarantine_counts, "table_name"), passed=F.bool_and("passed")
    )
    if metrics["passed"]:
        manifest_log.commit(
            base, {name: f"{release_folder}/{name}/{_COMPLETE}" for name in complete}
        )
        for name, df in incomplete.items():
            df.write.parquet(f"{root}/quarantine/{name}", mode="overwrite")
    elif enforce:
        checks.enforce(checks.build_check_report(report, expected_counts))
    return report.select(
        "table_name",
        (F.col("row_count") + F.col("quarantined_rows")).alias("built_rows"),
        "quarantined_rows",
        F.when(F.lit(metrics["passed"]), F.col("row_count"))
        .otherwise(0)
        .alias("published_rows"),
        F.lit(metrics["passed"]).alias("published"),
    )


def has_release(spark: SparkSession, root: str) -> bool:
    """Return whether a star schema has been published at ``root``."""
    return bool(ManifestLog(spark, root).current().folders)


def read_published(spark: SparkSession, root: str) -> StarSchema:
    """Read the four tables of the current release."""
    manifest_log = ManifestLog(spark, root)
    folders = manifest_log.current().folders
    if not folders:
        raise FileNotFoundError(f"nothing has been published at {root}")
    return StarSchema(
        *(
            read_table(spark, name, manifest_log.path(folders[name]))
            for name in StarSchema._fields
        )
    )


def star_publish_gated(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_MONTH,
    output: str | None = None,
) -> DataFrame:
    """Build and publish the star schema from the archived files, quarantining incomplete rows."""
    files = InputFiles.restored_from(SourceTables(spark, data_dir))
    return publish_star(
        spark, files, output or new_scratch_path(spark, "star"), StarConfig(period)
    )
