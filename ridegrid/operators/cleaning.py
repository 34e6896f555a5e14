"""Trip cleaning rules. Only coordinates are validated; anomalous times and amounts are kept."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegrid.functions.planning import computed_once
from ridegrid.settings import COORDINATE_BOUNDS, FIELD_DEFAULTS, TRIP_ENDS
from ridegrid.sources.schemas import COORDINATE_COLUMNS

Bounds = Mapping[str, tuple[float, float]]

# Columns used by zone fitting and the reports.
ANALYSIS_COLUMNS = (
    "pickup_datetime",
    "dropoff_datetime",
    "passenger_count",
    "trip_distance",
    *COORDINATE_COLUMNS,
    "fare_amount",
    "tip_amount",
    "total_amount",
)

# Common coordinate errors, mapped to SQL templates for the corrected longitude and latitude.
_COORDINATE_FIXES = {
    "none": ("{lon}", "{lat}"),
    "swapped": ("{lat}", "{lon}"),
    "unsigned": ("-{lon}", "{lat}"),
    "tenfold_latitude": ("{lon}", "{lat} / 10"),
    "tenfold_longitude": ("{lon} / 10", "{lat}"),
}


def in_bounds(bounds: Bounds = COORDINATE_BOUNDS) -> Column:
    """Check that every coordinate is strictly within its bounds. Never true for null or NaN."""
    conditions = (
        f"{name} > {low}D AND {name} < {high}D" for name, (low, high) in bounds.items()
    )
    return F.expr(" AND ".join(conditions))


def filter_bounds(raw: DataFrame, bounds: Bounds = COORDINATE_BOUNDS) -> DataFrame:
    """Keep trips whose pickup and dropoff are both within bounds."""
    return raw.filter(in_bounds(bounds))


def fill_defaults(
    raw: DataFrame, defaults: Mapping[str, str] = FIELD_DEFAULTS
) -> DataFrame:
    """Fill nulls with default values. Empty strings are left unchanged."""
    return raw.na.fill(dict(defaults))


def clean(raw: DataFrame, bounds: Bounds = COORDINATE_BOUNDS) -> DataFrame:
    """Drop out-of-bounds trips and fill nulls with default values."""
    return fill_defaults(filter_bounds(raw, bounds))


def select_analysis_columns(
    trips: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Select ``extra_cols``, such as a key, followed by the analysis columns."""
    return trips.selectExpr(*extra_cols, *ANALYSIS_COLUMNS)


def recover_out_of_bounds_trips(
    raw: DataFrame, bounds: Bounds = COORDINATE_BOUNDS
) -> DataFrame:
    """Return corrected coordinates for rejected trips that a known fix brings within bounds.

    ``pickup_fix`` and ``dropoff_fix`` name the error corrected at each end, or are ``none``.
    """
    candidates = raw.filter(~in_bounds(bounds).eqNullSafe(True))
    for end in TRIP_ENDS:
        candidates = computed_once(
            candidates.withColumn(end, _repair_coordinates(end, bounds)), end
        )
    return candidates.dropna(subset=TRIP_ENDS).select(
        "trip_id", *(f"{end}.*" for end in TRIP_ENDS)
    )


def _repair_coordinates(end: str, bounds: Bounds) -> Column:
    """Return a struct with the coordinates and name of the first in-bounds fix, or null if none."""
    lon, lat = f"{end}_longitude", f"{end}_latitude"
    candidates = []
    for fix_name, templates in _COORDINATE_FIXES.items():
        new_lon, new_lat = (template.format(lon=lon, lat=lat) for template in templates)
        is_in_bounds = in_bounds({new_lon: bounds[lon], new_lat: bounds[lat]})
        struct_sql = (
            f"struct({new_lon} AS {lon}, {new_lat} AS {lat}, '{fix_name}' AS {end}_fix)"
        )
        candidates.append(F.when(is_in_bounds, F.expr(struct_sql)))
    return F.coalesce(*candidates)


def cleaning_funnel(raw: DataFrame, bounds: Bounds = COORDINATE_BOUNDS) -> DataFrame:
    """Count the rows dropped and remaining after each successive bounds check, in one scan."""
    rules = list(bounds.items())
    remaining_counts = [
        F.count_if(in_bounds(dict(rules[:step]))).alias(f"left_{step}")
        for step in range(1, len(rules) + 1)
    ]
    step_structs = (
        f"struct({step} AS step_no, '{name}' AS step_name,"
        f" left_{max(step - 1, 0)} - left_{step} AS dropped, left_{step} AS remaining)"
        for step, name in enumerate(["raw", *bounds])
    )
    counts = raw.agg(F.expr("count(*) AS left_0"), *remaining_counts)
    return counts.selectExpr(f"inline(array({', '.join(step_structs)}))")
