"""Extract area names and ZIP codes from address data."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Address fields that can provide the area name, in priority order.
NAME_FIELDS = ("commercial", "neighbourhood", "suburb", "road")
ADDRESS_FIELDS = (*NAME_FIELDS, "postcode")

_ADDRESS_SCHEMA = ", ".join(f"{field}: STRING" for field in ADDRESS_FIELDS)
_ENVELOPE_SCHEMA = f"items ARRAY<STRUCT<address: STRUCT<{_ADDRESS_SCHEMA}>, seal: STRING>>, fault STRING"
# Numeric address fields are quoted before parsing, as Spark would reformat values such as 1e4.
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*)(?:[.][0-9]+)?(?:[eE][+-]?[0-9]+)?"
_NUMERIC_FIELD_PATTERN = (
    rf"""("(?:{"|".join(ADDRESS_FIELDS)})"\s*:\s*)({_NUMBER_PATTERN})(?=\s*[,}}])"""
)
_STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'fault'
)"""


def parse_address_json(body: str) -> Column:
    """Return a geocoder response's ``address`` object, or null if the body is not valid JSON.

    Spark's JSON parser ignores anything after the first value. To validate the whole body, it is
    wrapped in an array and followed by a sentinel (``seal``). Truncated or trailing content then
    either makes the array malformed or displaces the sentinel.
    """
    sentinel = f"string(octet_length({body}))"
    quoted = f"""regexp_replace({body}, r'{_NUMERIC_FIELD_PATTERN}', '$1"$2"')"""
    envelope = (
        f"""concat('{{"items":[', {quoted}, ',{{"seal":"', {sentinel}, '"}}]}}')"""
    )
    parsed = f"from_json({envelope}, '{_ENVELOPE_SCHEMA}', {_STRICT_JSON_OPTIONS})"
    has_sentinel = (
        f"size({parsed}.items) = 2 AND get({parsed}.items, 1).seal = {sentinel}"
    )
    return F.expr(
        f"if({parsed}.fault IS NULL AND {has_sentinel}, {parsed}.items[0].address, NULL)"
    )


def coalesce_area_name() -> Column:
    """Return the first non-null name field. An empty string counts as a name."""
    return F.expr(f"coalesce({', '.join(NAME_FIELDS)})")


def normalize_postcode(postcode: str = "postcode") -> Column:
    """Extract a postcode's five-digit prefix as a string, preserving leading zeros."""
    return F.expr(f"if({postcode} RLIKE '^[0-9]{{5}}', left({postcode}, 5), NULL)")
