"""End-to-end CLI tests, from input files to query results and exit codes."""

import pytest

from fareweather.catalog import jobs
from fareweather.cli import main
from fareweather.plans.loads.monthly import TripDeliveryTable
from fareweather.plans.loads.upsert import CurrentReadingsTable
from tests import rows
from tests.compare import assert_matches_sql, assert_rows
from tests.rows import AUGUST, JULY, july, make_nta, make_reading, trip, zone


@pytest.fixture
def run(spark, capsys):
    """Provide a CLI runner that checks the exit code and returns the output with spaces removed."""

    def invoke(*args, status=0):
        assert main(list(map(str, args))) == status
        return "".join(capsys.readouterr()).replace(" ", "")

    return invoke


@pytest.fixture(scope="module")
def delivery(tmp_path_factory):
    return rows.write_files(
        tmp_path_factory.mktemp("delivery"),
        trips=[trip(), trip(), trip("no clock")],
        readings=[make_reading(july(hour)) for hour in range(744)],
        zones=[zone(1, "Oak")],
        ntas=[make_nta("N1", "Oak")],
    )


def test_build_then_check_query_refresh_and_stream(spark, run, delivery, tmp_path):
    star_dir = tmp_path / "star"
    stream_dir = tmp_path / "stream"
    assert "|row_count|times|744|744|true|" in run(
        "build", "--input", delivery, "--output", star_dir
    )
    assert "expected720" in run(
        "check", "--star", star_dir, "--month", "2018-06", status=1
    )
    assert "|20.0|" in run(
        "sql", "--star", star_dir, "SELECT sum(total_amount) FROM trips"
    )

    zones_path = tmp_path / "edition.csv"
    zones_path.write_text("header\n1,South,Oak,Core\n")
    changes = run(
        "refresh-locations",
        "--input",
        delivery,
        "--zones",
        zones_path,
        "--star",
        star_dir,
    )
    assert "|updated|1|" in changes
    assert '"boro_name":"South"' in run("preview", "--star", star_dir)

    run(
        "stream-trips",
        "--files",
        f"{delivery}/trips",
        "--star",
        star_dir,
        "--output",
        stream_dir,
    )
    assert spark.read.parquet(str(stream_dir / "trips")).count() == 2


def test_build_exits_with_error_on_failed_quality_check(run, delivery, tmp_path):
    output = run(
        "build", "--input", delivery, "--output", tmp_path, "--month=2018-08", status=1
    )
    assert "qualitychecksfailed:row_countoftimesis0" in output


def test_command_cleans_up_intermediate_tables(run, delivery, tmp_path, stored_tables):
    tables_before = stored_tables()
    run("build", "--input", delivery, "--output", tmp_path)
    assert stored_tables() == tables_before
    run("check", "--star", tmp_path)


def test_published_star_schema_passes_checks(run, delivery, tmp_path):
    assert "|trips|2|0|2|true|" in run(
        "publish", "--input", delivery, "--output", tmp_path
    )
    run("check", "--star", tmp_path)


def test_preview_files_then_update_and_save_full_query_result(
    spark, run, delivery, tmp_path
):
    output = run("preview-files", "--input", delivery)
    counts = [
        output.count(f"|{name}|") for name in ("trips", "readings", "zones", "ntas")
    ]
    assert counts == [3, 5, 1, 1] and '"pu_date":"2018-07-01T00:06:00' in output
    star_dir = tmp_path / "star"
    result_dir = tmp_path / "saved"
    output = run(
        "update", "--input", delivery, "--file-month", "2018-07", "--output", star_dir
    )
    assert "|2018-07-01|744|2|0|1|744|0|20.0|" in output
    run("sql", "--star", star_dir, "--save", result_dir, "SELECT * FROM temperatures")
    assert spark.read.parquet(str(result_dir)).count() == 744


def test_backfill(run, delivery, tmp_path):
    output = run(
        "backfill",
        "--input",
        delivery,
        "--output",
        tmp_path,
        "--months=2018-01:2018-12",
    )
    assert "|2018-07-01|744|744|true|2|744|" in output


def test_validate_and_load_trips(spark, run, delivery, tmp_path):
    trips_dir = f"{delivery}/trips"
    output = run(
        "validate", "trips", "--files", trips_dir, "--output", tmp_path / "lines"
    )
    assert "|trips.csv|bad_time|1|" in output
    run(
        "load-trips",
        "--files",
        trips_dir,
        "--file-month",
        "2018-08",
        "--output",
        tmp_path,
    )
    summary_df = TripDeliveryTable(spark, str(tmp_path)).summary()
    assert_rows(summary_df, [(AUGUST, JULY, 2, 20.0), (AUGUST, None, 1, 10.0)])


def test_upsert_readings(spark, run, awkward_dir, tmp_path):
    readings_dir = f"{awkward_dir}/sensor_readings.parquet"
    run(
        "upsert-readings",
        "--files",
        readings_dir,
        "--batch",
        "first",
        "--output",
        tmp_path,
    )
    assert_matches_sql(
        CurrentReadingsTable(spark, str(tmp_path)).read(),
        awkward_dir,
        "readings_upsert",
    )


def test_jobs_run_by_name(spark, run, awkward_dir, tmp_path):
    assert len(run("list").splitlines()) == len(jobs())
    result_dir = tmp_path / "saved"
    run(
        "run",
        "trips_in_progress",
        "--data",
        awkward_dir,
        "--period",
        "2018-06",
        "--save",
        result_dir,
    )
    assert spark.read.parquet(str(result_dir)).count() == 720
    run("run", "quality_gate", "--data", awkward_dir, "--enforce", status=1)
    with pytest.raises(SystemExit, match="2"):
        run("run", "sensor_gaps", "--data", awkward_dir, "--period", "2018-06")
