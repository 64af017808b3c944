"""Column expressions shared by the point and band operators.

Everything here is a plain ``pyspark.sql.Column`` built from built-in
functions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label spellings carried in every ``extrema`` column.
MAXIMA = "maxima"
MINIMA = "minima"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts: str | Column, wall_clock: bool = False) -> Column:
    """Seconds since 1970-01-01 UTC as a double, microseconds as the fraction.

    ``ts`` is a ``timestamp``; with ``wall_clock=True`` it is a
    ``timestamp_ntz`` whose wall time is read as UTC, independent of the
    session time zone.
    """
    c = col(ts)
    if wall_clock:
        # From the parts of the wall time: timestamp arithmetic would pass through the session zone and its clock changes.
        day = F.unix_date(c.cast("date")).cast("long")
        whole = (day * 24 + F.hour(c)) * 3600 + F.minute(c) * 60
        micros = whole * 1_000_000 + (F.date_part(F.lit("SECOND"), c) * 1_000_000).cast("long")
    else:
        micros = F.unix_micros(c)
    return (micros / F.lit(1_000_000.0)).cast("double")


def axis_number(df, name: str) -> Column:
    """Column ``name`` of ``df`` as a number: days for a date, seconds for a timestamp, else the column itself."""
    kind = dict(df.dtypes)[name]
    if kind == "date":
        return F.unix_date(name)
    return epoch_seconds_of(df, name) if kind.startswith("timestamp") else F.col(name)


def epoch_seconds_of(df, name: str) -> Column:
    """``epoch_seconds`` of column ``name`` of ``df``, chosen by its timestamp type."""
    return epoch_seconds(name, wall_clock=dict(df.dtypes)[name] == "timestamp_ntz")


def is_number(c: str | Column) -> Column:
    """True when the value is neither null nor NaN."""
    v = col(c)
    return v.isNotNull() & ~F.isnan(v)


def slope(dy: Column, dx: Column) -> Column:
    """Difference quotient ``dy / dx`` that fails loudly on a repeated axis value.

    A repeated x would silently give +-Infinity or NaN; the series builders
    remove repeated x before detection, so reaching this error means the
    caller skipped validation.
    """
    return F.when(
        dx == 0, F.raise_error(F.lit("repeated x value in an ordered series: slope is undefined"))
    ).otherwise(dy / dx).cast("double")


def nonzero_sign(c: str | Column) -> Column:
    """Sign of a slope as an int, or null when the slope is zero or missing."""
    v = col(c)
    return F.when(v > 0, F.lit(1)).when(v < 0, F.lit(-1))


def band_value(extrema: str | Column = "extrema", hi: str | Column = "hi",
               low: str | Column = "low") -> Column:
    """The price that decides a band turn: ``low`` for a peak, ``hi`` for a trough."""
    return F.when(col(extrema) == MAXIMA, col(low)).when(col(extrema) == MINIMA, col(hi))
