"""Truncate timestamps to UTC days and months, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def epoch_period_index(timestamp_col: str, period_micros: int) -> Column:
    """Return the number of whole periods of ``period_micros`` microseconds from the Unix epoch to ``timestamp_col``."""
    epoch_micros = f"unix_micros(`{timestamp_col}`)"
    return F.expr(
        f"({epoch_micros} - pmod({epoch_micros}, {period_micros})) div {period_micros}"
    )


def utc_day(timestamp_col: str) -> Column:
    """Return the UTC date of ``timestamp_col``."""
    return F.date_from_unix_date(
        epoch_period_index(timestamp_col, MICROS_PER_DAY).cast("int")
    )


def utc_month(timestamp_col: str) -> Column:
    """Return the first day of the UTC month of ``timestamp_col``."""
    return F.trunc(utc_day(timestamp_col), "month")
