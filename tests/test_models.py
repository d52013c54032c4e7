"""Model tests for holdout accuracy, recovery of synthetic effects and test data leakage."""

import math
import statistics
from collections import defaultdict
from datetime import date

import numpy as np
import pytest

from fareweather.plans import grain
from fareweather.plans.models import clusters, duration, forecast, heat, imputation
from fareweather.plans.models.curves import Knots
from fareweather.sources.tables import SourceTables
from tests import brute_force, rows
from tests.compare import assert_rows, run_duckdb_query, collect_sorted_rows
from tests.rows import NAN, export, july, make_nta, make_reading, trip, zone

TEST_START = july(24 * 24)


@pytest.fixture(scope="module")
def planted():
    """Synthetic demand: rises above 82 degrees in zone 1, weather-independent in 2, zero in 3."""
    rng = np.random.default_rng(6)
    daily_temperatures = rng.uniform(68, 92, size=31)
    trips = [trip("no clock"), trip(origin=None), trip(origin=77)]
    readings = [make_reading(air_temp=NAN)]
    for hour in range(744):
        temperature = daily_temperatures[hour // 24] + 4 * math.sin(hour * math.pi / 12)
        readings.append(make_reading(july(hour), temperature))
        base_rate = 24 if hour % 24 > 6 else 4
        for origin, lift in ((1, 0.1 * max(temperature - 82, 0)), (2, 0)):
            trips += [trip(july(hour), origin=origin)] * rng.poisson(
                base_rate * (1 + lift)
            )
    return {
        "taxi_trips": trips,
        "sensor_readings": readings,
        "taxi_zones": [zone(1, "Oak"), zone(2, "Oak"), zone(3, "Oak"), zone(4, None)],
        "nta_files": [export(make_nta("N1", "Oak"))],
    }


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory, planted):
    return rows.write_tables(tmp_path_factory.mktemp("planted"), **planted)


class TestDemandForecast:
    @pytest.mark.parametrize(
        ("tables", "ratio"), [("small_dir", 1.05), ("medium_dir", 0.95)]
    )
    def test_error_is_within_ratio_of_zone_mean_baseline(
        self, spark, request, tables, ratio
    ):
        data_dir = request.getfixturevalue(tables)
        counts = run_duckdb_query(data_dir, "zone_hour_pickups").to_pandas()
        train_counts = counts[
            (counts.hour_start >= july()) & (counts.hour_start < TEST_START)
        ]
        result = forecast.demand_forecast(spark, data_dir).toArrow().to_pandas()
        actual = (
            result.drop(columns="pickups").merge(counts, how="left").pickups.fillna(0)
        )
        zone_means = result.location_id.map(
            train_counts.groupby("location_id").pickups.sum() / (24 * 24)
        )

        assert len(result) == 7 * 24 * len(rows.read_rows(data_dir, "taxi_zones"))
        assert (result.pickups == actual).all() and (result.predicted >= 0).all()
        error = np.linalg.norm(result.predicted - actual)
        assert error <= ratio * np.linalg.norm(zone_means.fillna(0) - actual)

    def test_temperature_features_reduce_rmse_for_heat_sensitive_demand(
        self, spark, planted_dir
    ):
        errors_df = forecast.demand_forecast_errors(spark, planted_dir)
        rmse = dict(collect_sorted_rows(errors_df.select("model", "rmse")))
        assert rmse["with_temperature"] < 0.9 * rmse["without_temperature"]
        assert rmse["without_temperature"] < rmse["zone_mean"]

    def test_holdout_trips_do_not_leak_into_training(
        self, spark, tmp_path, planted, planted_dir
    ):
        augmented_trips = (
            planted["taxi_trips"] + [trip(TEST_START, origin=3), trip(july(700))] * 500
        )
        augmented_dir = rows.write_tables(
            tmp_path, **planted | {"taxi_trips": augmented_trips}
        )
        original_df, augmented_df = (
            forecast.demand_forecast(spark, path)
            for path in (planted_dir, augmented_dir)
        )
        assert_rows(
            augmented_df.drop("pickups"),
            collect_sorted_rows(original_df.drop("pickups")),
        )

    def test_predictions_are_finite_on_edge_case_data(self, spark, awkward_dir):
        predictions = (
            forecast.demand_forecast(spark, awkward_dir)
            .toArrow()["predicted"]
            .to_pylist()
        )
        assert len(predictions) == 9 * 7 * 24 and all(
            0 <= x < math.inf for x in predictions
        )


def test_response_curves_recover_breakpoint_in_heat_sensitive_zone(spark, planted_dir):
    result = heat.temperature_response_curve(spark, planted_dir).toArrow().to_pandas()
    sensitive, insensitive, no_trips = (
        result[result.location_id == key].sort_values("temperature")
        for key in (1, 2, 3)
    )
    cool, mild, hot = np.interp([72, 81, 90], sensitive.temperature, sensitive.response)
    assert hot - mild > 3 * abs(mild - cool) and hot / mild == pytest.approx(
        1.8, rel=0.2
    )
    assert np.interp(
        [72, 81, 90], insensitive.temperature, insensitive.response
    ) == pytest.approx([1, 1, 1], abs=0.1)
    assert (sensitive.pickups_if_warmer > 1.1 * sensitive.pickups).all()
    assert list(insensitive.pickups_if_warmer) == pytest.approx(
        list(insensitive.pickups), rel=0.03
    )
    assert no_trips.response.isna().all() and (no_trips.pickups_if_warmer == 0).all()


def test_knots_and_imputation_are_robust_to_single_outlier(spark, medium_dir, tmp_path):
    readings = rows.read_rows(medium_dir, "sensor_readings")
    base_reading = next(
        row for row in readings if row["date"] == "7/10/2018" and row["hour"] == 12
    )
    # The outlier is synthetic.
    with_outlier = [
        *readings,
        base_reading | {"sensor_id": "faulty", "air_temp": 9999.0},
    ]
    knots, errors = [], []
    for data_dir in (
        medium_dir,
        rows.write_tables(tmp_path, sensor_readings=with_outlier),
    ):
        hourly_df = grain.average_temperature_by_area(
            SourceTables(spark, data_dir).readings(), "nta_code"
        )
        knots.append(
            Knots.spanning(hourly_df.withColumnRenamed("air_temp", "avg_temp")).points
        )
        result = (
            imputation.temperature_imputation_model(spark, data_dir)
            .toArrow()
            .to_pandas()
        )
        errors.append((result.predicted_temp - result.actual_temp).abs().mean())
    assert knots[1] == pytest.approx(knots[0], abs=1)
    assert errors[1] == pytest.approx(errors[0], rel=0.01)


def test_zero_warming_scenario_matches_observed_pickups(spark, awkward_dir):
    result = heat.temperature_response_curve(spark, awkward_dir, warming=0).collect()
    assert result and all(
        row.pickups_if_warmer == pytest.approx(row.pickups) for row in result
    )


class TestTripDuration:
    @staticmethod
    def _split(data_dir):
        train_rows, test_rows = [], []
        for row in rows.read_rows(data_dir, "taxi_trips"):
            minutes = brute_force.trip_duration_minutes(row) or 0
            miles = row["trip_distance"] or 0
            if 1 <= minutes <= 180 and 0 < miles <= 100:
                pickup = brute_force.parse_time(row["pu_date"])
                sample = (
                    pickup,
                    row["pu_location_id"],
                    row["do_location_id"],
                    miles,
                    minutes,
                )
                (train_rows if pickup < TEST_START else test_rows).append(sample)
        return train_rows, test_rows

    def test_halves_error_of_median_baseline(self, spark, small_dir):
        train_rows, test_rows = self._split(small_dir)
        result = duration.trip_duration_model(spark, small_dir).toArrow()
        assert_rows(result.drop_columns("predicted_minutes"), test_rows)
        median = statistics.median(row[-1] for row in train_rows)
        error = sum(abs(row[-1] - row[-2]) for row in collect_sorted_rows(result))
        assert error <= 0.5 * sum(abs(row[-1] - median) for row in test_rows)

    def test_learns_slow_zone_without_holdout_leakage(self, spark, tmp_path):
        train_rows = [
            trip(
                july(hour),
                july(hour + miles * origin / 20),
                origin,
                trip_distance=float(miles),
            )
            for hour in range(200)
            for miles in range(1, 11)
            for origin in (1, 2)
        ]
        predictions = []
        for hours in (0.25, 3):
            times = july(600), july(600 + hours)
            test_rows = [
                trip(*times, origin, trip_distance=5.0) for origin in (1, 2, 9, None)
            ]
            data_dir = rows.write_tables(
                tmp_path / str(hours), taxi_trips=train_rows + test_rows * 50
            )
            result_df = duration.trip_duration_model(spark, data_dir)
            predictions.append(
                dict(
                    collect_sorted_rows(
                        result_df.select("pu_location_id", "predicted_minutes")
                    )
                )
            )
        assert predictions[0] == pytest.approx(predictions[1])
        assert predictions[0] == pytest.approx(
            {1: 15, 2: 30, 9: 21, None: 21}, rel=0.05
        )

    def test_predictions_are_positive_on_edge_case_data(self, spark, awkward_dir):
        result = duration.trip_duration_model(spark, awkward_dir).toArrow()
        assert_rows(
            result.drop_columns("predicted_minutes"), self._split(awkward_dir)[1]
        )
        assert all(0 < x < math.inf for x in result["predicted_minutes"].to_pylist())

    def test_handles_single_row_and_empty_training_sets(self, spark, tmp_path):
        data_dir = rows.write_tables(
            tmp_path, taxi_trips=[trip(), trip(july(600), july(601))]
        )
        result_df = duration.trip_duration_model(spark, data_dir)
        assert_rows(result_df.select("predicted_minutes"), [(24.0,)])
        assert duration.trip_duration_model(spark, data_dir, date(2018, 1, 1)).isEmpty()


class TestTemperatureImputation:
    @staticmethod
    def _split(data_dir):
        groups = defaultdict(list)
        for row in run_duckdb_query(data_dir, "parsed_readings").to_pylist():
            if None not in (key := (row["sensor_id"], row["hour_start"])):
                value = row["air_temp"]
                groups[key] += (
                    [value] if value is not None and math.isfinite(value) else []
                )
        train_values = defaultdict(list)
        observed_counts = defaultdict(int)
        target_rows = []
        for (sensor, hour), values in sorted(groups.items()):
            observed_counts[sensor] += bool(values)
            if values and observed_counts[sensor] % 10:
                train_values[sensor].append(statistics.fmean(values))
            else:
                target_rows.append(
                    (sensor, hour, statistics.fmean(values) if values else None)
                )
        return train_values, target_rows

    @pytest.mark.parametrize("tables", ["small_dir", "medium_dir"])
    def test_halves_error_of_sensor_mean_baseline(self, spark, request, tables):
        data_dir = request.getfixturevalue(tables)
        train_values, target_rows = self._split(data_dir)
        result = imputation.temperature_imputation_model(spark, data_dir).toArrow()
        assert_rows(result.drop_columns("predicted_temp"), target_rows)
        holdout = [row for row in collect_sorted_rows(result) if row[2] is not None]
        error = sum(abs(actual - predicted) for _, _, actual, predicted in holdout)
        baseline_error = sum(
            abs(row[2] - statistics.fmean(train_values[row[0]])) for row in holdout
        )
        assert error <= 0.5 * baseline_error

    def test_holdout_values_do_not_leak_into_training(
        self, spark, tmp_path, awkward_dir
    ):
        _, target_rows = self._split(awkward_dir)
        holdout_keys = {row[:2] for row in target_rows if row[2] is not None}
        readings = [
            (
                row | {"air_temp": 500.0}
                if (row["sensor_id"], row["hour_start"]) in holdout_keys
                else row
            )
            for row in run_duckdb_query(awkward_dir, "parsed_readings").to_pylist()
        ]
        original, perturbed = (
            imputation.temperature_imputation_model(spark, data_dir).toArrow()
            for data_dir in (
                awkward_dir,
                rows.write_tables(tmp_path, sensor_readings=readings),
            )
        )
        assert_rows(original.drop_columns("predicted_temp"), target_rows)
        assert all(map(math.isfinite, original["predicted_temp"].to_pylist()))
        assert_rows(
            perturbed.drop_columns("actual_temp"),
            collect_sorted_rows(original.drop_columns("actual_temp")),
        )

    def test_predicts_null_without_training_data(self, spark, tmp_path):
        data_dir = rows.write_tables(
            tmp_path, sensor_readings=[make_reading(air_temp=NAN)]
        )
        result_df = imputation.temperature_imputation_model(spark, data_dir)
        assert_rows(result_df, [("S1", july(), None, None)])


class TestDemandClusters:
    @staticmethod
    def _checked_cost(spark, data_dir, expected_clusters):
        """Assert the k-means invariants, then return the clustering cost and demand profiles."""
        counts = defaultdict(lambda: np.zeros(24))
        for row in run_duckdb_query(data_dir, "zone_hour_pickups").to_pylist():
            counts[row["location_id"]][row["hour_start"].hour] += row["pickups"]
        profiles = {
            key: hourly / hourly.sum()
            for key, hourly in counts.items()
            if hourly.sum() >= 24
        }
        result = clusters.zone_demand_clusters(spark, data_dir).collect()
        members = defaultdict(list)
        for row in result:
            members[row.cluster_id].append(row.location_id)
        centroids = {
            cluster_id: np.mean([profiles[k] for k in keys], 0)
            for cluster_id, keys in members.items()
        }

        assert sorted(row[:2] for row in result) == sorted(
            (k, counts[k].sum()) for k in profiles
        )
        assert len(members) == expected_clusters
        assert all(cluster_id == min(keys) for cluster_id, keys in members.items())
        for key, _, cluster_id, distance in result:
            distances = {
                other_id: np.linalg.norm(profiles[key] - centroid)
                for other_id, centroid in centroids.items()
            }
            assert distance == pytest.approx(distances[cluster_id], abs=1e-9)
            assert distance <= min(distances.values()) + 1e-4
        return sum(row.distance**2 for row in result), np.array(list(profiles.values()))

    def test_clustering_cost_is_near_optimal(self, spark, awkward_dir):
        cost, profiles = self._checked_cost(spark, awkward_dir, 4)
        assert cost <= 1.2 * brute_force.optimal_kmeans_cost(profiles, 4)

    def test_converges_with_many_zones(self, spark, medium_dir):
        self._checked_cost(spark, medium_dir, 4)

    def test_equal_profiles_share_a_cluster(self, spark, tmp_path):
        trip_counts = {(1, 8): 24, (2, 8): 48, (3, 20): 30, (4, 20): 23}
        trips = [
            trip(july(hour), origin=zone_id)
            for (zone_id, hour), n in trip_counts.items()
            for _ in range(n)
        ]
        cost, _ = self._checked_cost(
            spark, rows.write_tables(tmp_path, taxi_trips=trips), 2
        )
        assert cost == 0
