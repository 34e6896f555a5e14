"""Join helpers that check size before broadcasting and handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ridegrid.workspace import materialise

BROADCAST_BYTES = 64 * 1024 * 1024

# Number of hot keys to join separately. No remaining key can exceed 1 / _BUSY_KEYS of the rows.
_BUSY_KEYS = 10_000


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    row_counts: str | None = None,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` that has at most one row per key.

    The lookup is materialised and broadcast if its estimated size is within ``broadcast_bytes``.
    Otherwise only its hot-key entries are broadcast, and just the remaining rows are shuffled.
    ``how`` is any join type that doesn't keep unmatched lookup rows. If the lookup already has a
    row count for every repeated key, pass that column's name as ``row_counts`` to skip counting.
    """
    keys = list(keys)
    lookup = materialise(lookup)
    if estimate_size_bytes(lookup) <= broadcast_bytes:
        return df.join(F.broadcast(lookup), keys, how)

    key_counts = lookup if row_counts else df.groupBy(keys).count()
    top_key_counts = key_counts.orderBy(F.desc(row_counts or "count")).limit(_BUSY_KEYS)
    hot_keys = F.broadcast(materialise(top_key_counts.select(keys)))
    hot_lookup = F.broadcast(lookup.join(hot_keys, keys, "left_semi"))
    hot_joined = null_safe_join(df, hot_keys, keys, "left_semi").join(
        hot_lookup, keys, how
    )
    cold_joined = null_safe_join(df, hot_keys, keys, "left_anti").join(
        lookup, keys, how
    )
    return hot_joined.unionByName(cold_joined)


def size_aware_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Join on unskewed keys, such as IDs, broadcasting ``right`` if its estimated size is small."""
    right = materialise(right)
    can_broadcast = estimate_size_bytes(right) <= broadcast_bytes
    return left.join(F.broadcast(right) if can_broadcast else right, list(keys), how)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns from ``left``."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate size as 8 bytes per row and field, plus the string length of non-numeric values."""
    size_exprs = [str(8 * (len(df.columns) + 1))] + [
        f"nvl(octet_length(string({field.name})), 0)"
        for field in df.schema
        if not isinstance(field.dataType, NumericType)
    ]
    return df.selectExpr(f"nvl(sum({' + '.join(size_exprs)}), 0)").collect()[0][0]
