"""Date and time arithmetic on wall-clock (``timestamp_ntz``) columns.

Spark's ``date_trunc`` and ``timestampdiff`` are avoided because they convert these values through
the session time zone, which shifts timestamps near DST transitions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_YEAR_ZERO = "TIMESTAMP_NTZ '0000-01-01 00:00:00'"


def iso_weekday(ts: str) -> Column:
    """Return the ISO day of the week (Monday is 1, Sunday is 7)."""
    return F.expr(f"weekday({ts}) + 1")


def day_name(ts: str) -> Column:
    """Return ``Mon`` to ``Sun``. A lookup is several times faster than Spark's ``dayname``."""
    return F.expr(
        f"get(array('Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun'), weekday({ts}))"
    )


def date_label(ts: str, pattern: str = "MM/dd/yyyy") -> Column:
    """Format the date part of a timestamp as a string."""
    return F.date_format(F.expr(f"date({ts})"), pattern)


def month_index(ts: str) -> Column:
    """Return the number of months since year 0, so consecutive months differ by one."""
    return F.expr(f"year({ts}) * 12 + month({ts}) - 1")


def format_month_index(index: str) -> Column:
    """Format a :func:`month_index` as ``yyyy-MM``."""
    return date_label(f"add_months(DATE '0000-01-01', {index})", "yyyy-MM")


def epoch_seconds(ts: str) -> Column:
    """Return wall-clock seconds since the Unix epoch, rounded down."""
    return F.expr(_epoch_seconds_sql(ts))


def seconds_between(start: str, end: str, time_zone: str | None = None) -> Column:
    """Return ``end`` minus ``start`` in seconds, after truncating both to whole seconds.

    Defaults to the wall-clock difference. With ``time_zone``, returns the actual elapsed time in
    that zone; timestamps in a DST gap or overlap use the offset from before the transition.
    """
    start, end = _epoch_seconds_sql(start), _epoch_seconds_sql(end)
    if time_zone is not None:
        start, end = (
            f"unix_seconds(to_utc_timestamp(timestamp_seconds({seconds}), '{time_zone}'))"
            for seconds in (start, end)
        )
    return F.expr(f"{end} - {start}")


def slot_index(ts: str, slot_minutes: int) -> Column:
    """Return the index of the time slot containing ``ts``, counted from the Unix epoch."""
    return F.expr(f"floor({_epoch_seconds_sql(ts)} / {slot_minutes * 60})")


def ceil_slot_index(ts: str, slot_minutes: int) -> Column:
    """Return the index of the first slot starting at or after ``ts``, to microsecond precision."""
    return slot_index(f"({ts} - INTERVAL 1 MICROSECOND)", slot_minutes) + 1


def slot_start(index: str, slot_minutes: int) -> Column:
    """Return the wall-clock start time of the slot with the given index."""
    return F.expr(f"timestampadd(MINUTE, {index} * {slot_minutes}, {_EPOCH})")


def dates_of_year(year: int) -> Column:
    """Return an array of all dates in ``year``."""
    return F.expr(f"sequence(make_date({year}, 1, 1), make_date({year}, 12, 31))")


def in_year(ts: str, year: int) -> Column:
    """Check whether ``ts`` falls in ``year``, using a range filter to allow predicate pushdown."""
    return F.expr(
        f"{ts} >= TIMESTAMP_NTZ '{year:04d}-01-01' "
        f"AND {ts} < TIMESTAMP_NTZ '{year + 1:04d}-01-01'"
    )


def _epoch_seconds_sql(ts: str) -> str:
    # unix_timestamp costs only one division, but rounds fractional seconds up before 1970.
    pre_epoch_seconds = f"bigint({ts} - {_YEAR_ZERO}) - bigint({_EPOCH} - {_YEAR_ZERO})"
    return f"if({ts} >= {_EPOCH}, unix_timestamp({ts}), {pre_epoch_seconds})"
