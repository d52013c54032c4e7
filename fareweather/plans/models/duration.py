"""Trip duration model.

The target is log minutes, so effects are multiplicative and predictions reflect the typical trip
rather than a mean inflated by long outliers. It is modelled as a smooth function of distance, plus
effects for the time of day, the pickup zone and the drop-off zone.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareweather.functions import clock
from fareweather.functions.values import clamp, zero_if_null
from fareweather.operators.columns import with_computed
from fareweather.operators.joins import materialize_lookup
from fareweather.operators.regression import LinearFit, fit_linear
from fareweather.period import midnight_key
from fareweather.plans import grain
from fareweather.sources.scratch import materialize, materialize_with_metrics
from fareweather.sources.tables import SourceTables

FIRST_TEST_DAY = date(2018, 7, 25)
# Trips outside these bounds are treated as meter errors.
_DURATION_RANGE_MINUTES = (1, 180)
_MAX_TRIP_MILES = 100

_SLOTS_PER_DAY = 48
_RIDGE_PENALTY = 1.0
# Prior strength: the trip count at which a zone's effect is shrunk by half.
_ZONE_PRIOR = 100


def _distance_terms() -> list[Column]:
    log_distance = F.log1p("trip_distance")
    return [
        log_distance,
        log_distance * log_distance,
        log_distance * log_distance * log_distance,
    ]


def _build_features() -> Column:
    """Build the feature array: the distance terms, then the one-hot encoded time-of-day slot."""
    slots = F.sequence(F.lit(0), F.lit(_SLOTS_PER_DAY - 1))
    indicators = F.transform(slots, lambda slot: (slot == F.col("slot")).cast("double"))
    return F.concat(F.array(*_distance_terms()), indicators)


def _predict_log_minutes(fit: LinearFit) -> Column:
    slot_effects = F.lit(list(fit.coefficients[-_SLOTS_PER_DAY:]))
    return fit.intercept + fit.effect(_distance_terms()) + slot_effects[F.col("slot")]


@dataclass(frozen=True)
class DurationModel:
    """A regression on distance and time of day, plus a lookup table of effects per zone column."""

    fit: LinearFit
    zone_effects: dict[str, DataFrame]

    @classmethod
    def train(cls, trips: DataFrame) -> DurationModel:
        """Train on the output of ``filter_plausible_trips``, in two aggregation passes."""
        target = F.log("minutes")
        rounded_distance = F.rint(F.col("trip_distance") * 100) / 100
        binned = trips.groupBy("slot", rounded_distance.alias("trip_distance")).agg(
            F.avg(target).alias("target"), F.count("*").alias("trips")
        )
        num_features = len(_distance_terms()) + _SLOTS_PER_DAY
        fit = fit_linear(
            binned,
            _build_features(),
            num_features,
            F.col("target"),
            F.col("trips"),
            _RIDGE_PENALTY,
        )
        route_residuals = materialize(
            trips.groupBy(*grain.ROUTE_KEY).agg(
                F.sum(target - _predict_log_minutes(fit)).alias("left"),
                F.count("*").alias("trips"),
            )
        )
        zone_effects = {}
        for zone_col in grain.ROUTE_KEY:
            shrunk_effect = F.sum("left") / (F.sum("trips") + _ZONE_PRIOR)
            zone_effects[zone_col] = materialize_lookup(
                route_residuals.groupBy(zone_col).agg(shrunk_effect.alias("effect"))
            )
            route_residuals = (
                route_residuals.join(zone_effects[zone_col], zone_col, "left")
                .withColumn(
                    "left", F.col("left") - F.col("trips") * zero_if_null("effect")
                )
                .drop("effect")
            )
        return cls(fit, zone_effects)

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``predicted_minutes``. Null or unseen zones have an effect of zero."""
        scored = trips.withColumn("_log", _predict_log_minutes(self.fit))
        for zone_col, effects in self.zone_effects.items():
            scored = (
                scored.join(effects, zone_col, "left")
                .withColumn("_log", F.col("_log") + zero_if_null("effect"))
                .drop("effect")
            )
        minutes = F.exp(clamp("_log", *map(math.log, _DURATION_RANGE_MINUTES)))
        return scored.select(*trips.columns, minutes.alias("predicted_minutes"))


def filter_plausible_trips(trips: DataFrame) -> DataFrame:
    """Return the trips with a plausible distance and duration.

    The result includes ``pu_time``, ``time_id``, ``slot`` and ``minutes``.
    """
    distance = F.col("trip_distance")
    parsed = grain.with_trip_times(
        trips.filter((distance > 0) & (distance <= _MAX_TRIP_MILES))
    )
    return with_computed(
        parsed.filter(F.col("minutes").between(*_DURATION_RANGE_MINUTES)),
        time_id=clock.hour_key("pu_time"),
        slot=clock.day_slot("time_id"),
    ).select("pu_time", *grain.ROUTE_KEY, "trip_distance", "minutes", "time_id", "slot")


def trip_duration_model(
    spark: SparkSession, data_dir: str, first_test_day: date = FIRST_TEST_DAY
) -> DataFrame:
    """Train on trips before ``first_test_day``, and predict trip durations from that day on."""
    is_training = F.col("time_id") < midnight_key(first_test_day)
    trips, metrics = materialize_with_metrics(
        filter_plausible_trips(SourceTables(spark, data_dir).trips()),
        training=F.count_if(is_training),
    )
    model = DurationModel.train(trips.filter(is_training))
    test_trips = trips.filter(~is_training & F.lit(metrics["training"] > 0))
    return model.predict(test_trips).drop("time_id", "slot")
