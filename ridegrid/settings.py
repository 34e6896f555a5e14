"""Business constants for the analysis, used as default function arguments."""

from types import MappingProxyType

PICKUP = "pickup"
DROPOFF = "dropoff"
TRIP_ENDS = (PICKUP, DROPOFF)

# Exclusive coordinate bounds for clean trips, in degrees. Dropoff bounds are wider
# because cabs may drop off passengers outside the permitted pickup area.
COORDINATE_BOUNDS = MappingProxyType(
    {
        "pickup_latitude": (38.0, 43.0),
        "pickup_longitude": (-75.0, -72.0),
        "dropoff_latitude": (36.0, 44.0),
        "dropoff_longitude": (-76.0, -71.0),
    }
)

# Default values for missing ride fields.
FIELD_DEFAULTS = MappingProxyType({"store_and_fwd_flag": "N"})

# Area name overrides by ZIP code. Reports use these instead of the geocoded area.
AIRPORT_ZIP = "11420"
AREA_BY_ZIP = MappingProxyType({AIRPORT_ZIP: "JFK Terminal"})

# Number of zones per trip end, and the random seed used to fit them.
ZONE_COUNT = 12
ZONE_SEED = 1

REPORTING_YEAR = 2014
TRIP_FILE_PATTERN = f"tripdata_{REPORTING_YEAR}-*.csv"
CITY_TIME_ZONE = "America/New_York"

# Longer durations are assumed to come from a meter left running.
MAX_PLAUSIBLE_MINUTES = 180
# Higher passenger counts are assumed to be data entry errors.
MAX_PLAUSIBLE_PASSENGERS = 9
