"""Validate raw trip lines so that invalid ones can be quarantined rather than silently dropped."""

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridegrid.functions.parsing import parse_fields
from ridegrid.operators.cleaning import Bounds, in_bounds
from ridegrid.operators.joins import size_aware_join
from ridegrid.settings import COORDINATE_BOUNDS, TRIP_FILE_PATTERN
from ridegrid.sources.schemas import RIDE_SCHEMA, RIDE_FIELDS
from ridegrid.sources.trip_files import is_blank_line, split_fields


def filter_data_lines(lines: DataFrame, pattern: str = TRIP_FILE_PATTERN) -> DataFrame:
    """Return lines from files matching ``pattern``, excluding blank lines and each file's header.

    In ``pattern``, ``*`` is a wildcard that matches any text.
    """
    non_blank_lines = lines.filter(_file_name_matches(pattern) & ~is_blank_line())
    headers = non_blank_lines.groupBy("file_name").agg(
        F.expr("min(line_no) AS line_no")
    )
    return size_aware_join(
        non_blank_lines, headers, ["file_name", "line_no"], "left_anti"
    )


def validate_lines(lines: DataFrame, bounds: Bounds = COORDINATE_BOUNDS) -> DataFrame:
    """Parse each data line into typed ride fields, and set ``reason`` and ``bad_column`` if invalid.

    ``reason`` is the first failed check among ``field_count``, ``unreadable`` and
    ``out_of_bounds``. ``bad_column`` is the leftmost field that fails that check.
    """
    parse_failures = {
        name: F.expr(f"text.{name} IS NOT NULL AND {name} IS NULL")
        for name in RIDE_FIELDS
    }
    bounds_failures = {
        name: ~in_bounds({name: bounds[name]}).eqNullSafe(True)
        for name in RIDE_FIELDS
        if name in bounds
    }
    reasons = {
        "field_count": F.expr("text.miscounted IS NOT NULL"),
        "unreadable": F.expr("unreadable IS NOT NULL"),
        "out_of_bounds": F.expr("outside IS NOT NULL"),
    }
    return (
        lines.withColumn("text", split_fields())
        .withColumns(parse_fields(RIDE_SCHEMA, prefix="text."))
        .withColumns(
            {
                "unreadable": _first_matching_label(parse_failures),
                "outside": _first_matching_label(bounds_failures),
            }
        )
        .withColumns(
            {
                "reason": _first_matching_label(reasons),
                "bad_column": F.expr(
                    "if(text.miscounted IS NULL, nvl(unreadable, outside), NULL)"
                ),
            }
        )
        .drop("text", "unreadable", "outside")
    )


def audit_files(lines: DataFrame, pattern: str = TRIP_FILE_PATTERN) -> DataFrame:
    """Report each file's line counts, header validity and whether it matches ``pattern``.

    ``seen_lines`` counts data lines duplicated in a file whose name sorts earlier, and ``seen_in``
    is the first such name. Lines are shuffled as hashes and pre-aggregated per file, so a heavily
    duplicated line contributes only one row per file to its window partition.
    """
    non_blank_line = F.when(~is_blank_line(), F.struct("line_no", "line_text"))
    normalized_header = F.translate(
        F.min(non_blank_line)["line_text"], f'{ascii_uppercase} "', ascii_lowercase
    )
    file_stats = lines.groupBy("file_name").agg(
        _file_name_matches(pattern).alias("selected"),
        F.count_if(is_blank_line()).alias("blank_lines"),
        F.greatest(F.count(non_blank_line) - 1, F.lit(0)).alias("data_lines"),
        (normalized_header == ",".join(RIDE_FIELDS)).alias("header_ok"),
    )
    duplicate_counts = (
        filter_data_lines(lines, "*")
        .groupBy(F.expr("unhex(sha2(line_text, 256)) AS digest"), "file_name")
        .count()
        .withColumn("first_file", F.min("file_name").over(Window.partitionBy("digest")))
        .filter("first_file < file_name")
        .groupBy("file_name")
        .agg(F.expr("sum(count) AS seen_lines"), F.expr("min(first_file) AS seen_in"))
    )
    return file_stats.join(duplicate_counts, "file_name", "left").na.fill(
        0, ["seen_lines"]
    )


def _file_name_matches(pattern: str) -> Column:
    regex = r"(?s)\A" + ".*".join(rf"\Q{part}\E" for part in pattern.split("*")) + r"\z"
    return F.col("file_name").rlike(regex)


def _first_matching_label(conditions: Mapping[str, Column]) -> Column:
    return F.coalesce(
        *(F.when(condition, label) for label, condition in conditions.items())
    )
