"""Data quality jobs that profile and audit the ride records."""

from pyspark.sql import DataFrame, SparkSession

from ridegrid.operators import cleaning, quality
from ridegrid.plans.steps import publish_report, read_trips
from ridegrid.sources.tables import read_table


def raw_quality_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the raw numeric and string ride columns to identify missing values and outliers."""
    report = quality.profile(read_table(spark, data_dir, "trips"))
    return publish_report(report, data_dir, output_dir, "raw_quality_report")


def clean_quality_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the cleaned ride columns to show the effect of cleaning."""
    report = quality.profile(cleaning.clean(read_table(spark, data_dir, "trips")))
    return publish_report(report, data_dir, output_dir, "clean_quality_report")


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped by each coordinate filter and the clean trips that remain."""
    return cleaning.cleaning_funnel(read_table(spark, data_dir, "trips"))


def recoverable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair trips rejected only because coordinates are swapped, unsigned or scaled by ten."""
    return cleaning.recover_out_of_bounds_trips(read_table(spark, data_dir, "trips"))


def coordinate_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of the raw coordinates to help choose the cleaning bounds."""
    return quality.coordinate_quartiles(read_table(spark, data_dir, "trips"))


def coordinate_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outlier fences from exact coordinate quartiles and count the values outside them."""
    return quality.outlier_fences(read_table(spark, data_dir, "trips"))


def repeated_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate rides, which inflate report totals."""
    return quality.find_duplicate_rides(read_table(spark, data_dir, "trips"))


def delivery_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean, incomplete, late and early records per monthly delivery and vendor."""
    return quality.delivery_quality(read_table(spark, data_dir, "trips"))


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag deliveries with statistically significant drift in duration, distance or cost."""
    return quality.delivery_drift(read_trips(spark, data_dir))


def implausible_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag clean trips with implausible durations, distances or amounts that skew the averages."""
    return quality.implausible_trips(read_trips(spark, data_dir))


def longest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 clean trips by duration, which affect the mean durations most."""
    return quality.longest_trips(read_trips(spark, data_dir))
