"""Column helpers for operators that must preserve unrelated input columns."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_to_empty(text_col: str) -> Column:
    """Replace nulls in a text column with empty strings."""
    return F.coalesce(F.col(text_col), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Without this binding, an expression referenced in an array function's lambda is re-evaluated
    for every element, which takes quadratic time on long texts.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with input columns."""
    return f"_{uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Flatten ``struct`` into top-level columns, overwriting any with the same names.

    The struct is passed through a generator so that downstream filters don't recompute it.
    """
    tmp_col = temp_column_name()
    df = df.select("*", F.explode(F.array(struct)).alias(tmp_col))
    return (
        df.drop(*df.schema[tmp_col].dataType.names)
        .select("*", f"{tmp_col}.*")
        .drop(tmp_col)
    )
