"""Temperature statistics by neighbourhood.

Readings are first averaged per neighbourhood and hour, so neighbourhoods are weighted equally
regardless of sensor count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareweather.functions import clock
from fareweather.functions.stats import HOT_THRESHOLD
from fareweather.functions.values import round_for_comparison
from fareweather.operators.ranks import with_running_total
from fareweather.plans import grain
from fareweather.sources.scratch import materialize
from fareweather.sources.tables import SourceTables

_LAST_NIGHT_HOUR = 5


def heat_island_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank neighbourhoods by mean temperature excess over the hourly all-neighbourhood average."""
    hour_window = Window.partitionBy("time_id")
    is_night = clock.hour_of_day("time_id") <= _LAST_NIGHT_HOUR
    excess_by_nta = materialize(
        grain.average_temperature_by_area(
            SourceTables(spark, data_dir).readings(), "nta_code"
        )
        .withColumns(
            {
                "excess": F.col("air_temp") - F.avg("air_temp").over(hour_window),
                "codes": F.count("*").over(hour_window),
            }
        )
        .filter(F.col("codes") > 1)
        .groupBy("nta_code")
        .agg(
            F.count("*").alias("hours"),
            F.avg("excess").alias("mean_excess"),
            F.avg(F.when(is_night, F.col("excess"))).alias("night_excess"),
        )
        .withColumn("coolness", -round_for_comparison("mean_excess"))
    )
    tie_counts = excess_by_nta.groupBy("coolness").count()
    tenth_degree_bucket = F.floor(F.col("coolness") * 10)
    ranked = with_running_total(
        tie_counts, [], "coolness", "count", bucket=tenth_degree_bucket
    )
    rank = (F.col("running") - F.col("count") + 1).cast("int")
    return excess_by_nta.join(ranked, "coolness").select(
        "nta_code", "hours", "mean_excess", "night_excess", rank.alias("rank")
    )


def install_type_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each install type's bias against other types in its neighbourhood, by hour of day."""
    readings = SourceTables(spark, data_dir).readings()
    peer_window = Window.partitionBy("nta_code", "time_id")
    air_temp = F.col("air_temp")
    peer_mean = F.try_divide(
        F.sum(air_temp).over(peer_window) - air_temp, F.count("*").over(peer_window) - 1
    )
    return (
        grain.average_temperature_by_area(readings, "nta_code", "install_type")
        .withColumn("difference", air_temp - peer_mean)
        .filter(F.isnotnull("difference"))
        .groupBy("install_type", clock.hour_of_day("time_id").alias("hour_of_day"))
        .agg(
            F.count("*").alias("comparisons"),
            F.avg("difference").alias("mean_difference"),
        )
    )


def daily_temperature_summary(
    spark: SparkSession, data_dir: str, hot_threshold: float = HOT_THRESHOLD
) -> DataFrame:
    """Roll hourly temperatures up to daily lows, highs and hot hours per neighbourhood."""
    hour = clock.hour_of_day("time_id")
    rounded_temp = round_for_comparison("air_temp")
    return (
        grain.average_temperature_by_area(
            SourceTables(spark, data_dir).readings(), "nta_code"
        )
        .groupBy("nta_code", clock.day_of("time_id").alias("day"))
        .agg(
            F.count("*").alias("hours"),
            F.min("air_temp").alias("min_temp"),
            F.max("air_temp").alias("max_temp"),
            F.avg("air_temp").alias("mean_temp"),
            F.max_by(hour, F.struct(rounded_temp, -hour)).alias("hottest_hour"),
            F.count_if(rounded_temp >= hot_threshold).alias("hot_hours"),
        )
    )
