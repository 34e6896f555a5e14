"""Jobs that train on earlier trips and compare predictions with actuals for a holdout period."""

from pyspark.sql import DataFrame, SparkSession

from ridegrid.operators import prediction
from ridegrid.plans.steps import read_trips, read_zone_map


def predict_trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict durations for trips from November onwards using their endpoints and pickup time."""
    return prediction.predict_durations(read_trips(spark, data_dir))


def predict_trip_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict costs for trips from November onwards using endpoints, pickup time and tariff."""
    return prediction.predict_costs(read_trips(spark, data_dir))


def forecast_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each zone's hourly pickups in December from its year-to-date seasonality."""
    zones = read_zone_map(spark, data_dir)
    return prediction.forecast_zone_demand(read_trips(spark, data_dir), zones)
