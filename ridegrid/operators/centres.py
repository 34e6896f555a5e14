"""Assign each row to its nearest centre using column expressions instead of a join."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegrid.functions.grid import STEPS_PER_DEGREE
from ridegrid.functions.literals import nested_literal, sql_double
from ridegrid.functions.planning import computed_once

# Maximum number of centres to inline in one expression. Beyond that the generated code is too large
# for the JVM to compile, so we fall back to a slower loop over an array of centres.
MAX_INLINE_CENTRES = 32

# Nulls are encoded as NaN. Without null checks the generated code is smaller and faster.
_NAN_SQL = sql_double(math.nan)


def with_nearest_centre(
    df: DataFrame,
    grid_cols: Sequence[str],
    centres: Mapping[int, Sequence[float | str]],
    output_col: str,
) -> DataFrame:
    """Add the nearest centre's ID as ``output_col`` and squared distance as ``<output_col>_cost``.

    ``grid_cols`` hold each row's coordinates in grid steps. Centre coordinates are in degrees and
    may be column names if there are at most ``MAX_INLINE_CENTRES`` centres. Ties go to the lowest
    ID. A null point or an empty set of centres gives a null ID and a NaN cost.
    """
    cost_col = f"{output_col}_cost"
    if not centres:
        return df.selectExpr(
            "*", f"bigint(NULL) AS {output_col}", f"{_NAN_SQL} AS {cost_col}"
        )
    centre_ids, positions = zip(*sorted(centres.items()))
    if len(centres) > MAX_INLINE_CENTRES:
        with_centres = df.withColumn(
            "_centres", nested_literal(positions, "ARRAY<ARRAY<DOUBLE>>")
        )
        centre_id = F.get(nested_literal(centre_ids, "ARRAY<BIGINT>"), output_col)
        return with_nearest_centre_from_array(
            with_centres, grid_cols, "_centres", output_col
        ).withColumn(output_col, centre_id)

    distance_exprs = {
        f"_gap_{index}": _squared_distance_sql(
            grid_cols, [v if isinstance(v, str) else sql_double(v) for v in position]
        )
        for index, position in enumerate(positions)
    }
    min_distance_sql = f"least({', '.join(distance_exprs)}, {_NAN_SQL})"
    branches = " ".join(
        f"WHEN {name} THEN {centre_id}L"
        for name, centre_id in zip(distance_exprs, centre_ids)
    )
    argmin_sql = f"CASE {min_distance_sql} WHEN {_NAN_SQL} THEN NULL {branches} END"
    return _with_argmin_centre(
        df, grid_cols, distance_exprs, min_distance_sql, argmin_sql, output_col
    )


def with_nearest_centre_from_array(
    df: DataFrame, grid_cols: Sequence[str], centres_col: str, output_col: str
) -> DataFrame:
    """Like :func:`with_nearest_centre`, but read the centres from the array column ``centres_col``.

    Centre IDs are zero-based array indices. ``centres_col`` is dropped from the result.
    """
    distance_sql = _squared_distance_sql(
        grid_cols, [f"centre[{index}]" for index in range(len(grid_cols))]
    )
    distance_exprs = {"_gaps": f"transform({centres_col}, centre -> {distance_sql})"}
    min_distance_sql = f"nvl(array_min(_gaps), {_NAN_SQL})"
    argmin_sql = f"if(isnan({min_distance_sql}), NULL, int(array_position(_gaps, {min_distance_sql})) - 1)"
    return _with_argmin_centre(
        df, grid_cols, distance_exprs, min_distance_sql, argmin_sql, output_col
    ).drop(centres_col)


def _with_argmin_centre(
    df: DataFrame,
    grid_cols: Sequence[str],
    distance_exprs: Mapping[str, str],
    min_distance_sql: str,
    argmin_sql: str,
    output_col: str,
) -> DataFrame:
    """Evaluate ``distance_exprs`` as temporary columns and keep the minimum and its centre ID."""
    degree_exprs = {
        f"_{name}_degrees": f"nvl({name} / {STEPS_PER_DEGREE}D, {_NAN_SQL})"
        for name in grid_cols
    }
    temp_cols_sql = ", ".join([*degree_exprs, *distance_exprs])
    return (
        df.selectExpr(
            "*", *(f"{expr} AS {name}" for name, expr in degree_exprs.items())
        )
        .selectExpr(
            "*", *(f"{expr} AS {name}" for name, expr in distance_exprs.items())
        )
        .selectExpr(
            f"* EXCEPT ({temp_cols_sql})",
            f"{argmin_sql} AS {output_col}",
            f"{min_distance_sql} AS {output_col}_cost",
        )
        .transform(computed_once, output_col)
    )


def _squared_distance_sql(grid_cols: Sequence[str], centre: Sequence[str]) -> str:
    deltas = (
        f"(_{name}_degrees - ({value}))"
        for name, value in zip(grid_cols, centre, strict=True)
    )
    return " + ".join(f"{delta} * {delta}" for delta in deltas)
