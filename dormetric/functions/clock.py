"""The report clock and the date arithmetic built on it.

Every report takes ``as_of``, a timestamp. A date column compared with it
compares as that date's midnight. Passing ``None`` makes the expression read
the local wall clock each time the query runs, which is what a published view
needs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = dt.datetime(2024, 3, 15, 12, 0, 0)

AsOf = dt.datetime | dt.date | str | None


def to_datetime(as_of: AsOf) -> dt.datetime | None:
    if as_of is None:
        return None
    if isinstance(as_of, dt.datetime):
        return as_of
    if isinstance(as_of, dt.date):
        return dt.datetime(as_of.year, as_of.month, as_of.day)
    return dt.datetime.fromisoformat(str(as_of))


def clock(as_of: AsOf = DEFAULT_AS_OF) -> Column:
    """``as_of`` as a ``timestamp_ntz`` literal; the local time when ``None``."""
    ts = to_datetime(as_of)
    if ts is None:
        return F.localtimestamp()
    return F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz")


def shift_months(ts: Column, n: int) -> Column:
    """Calendar-month shift that keeps the time and clamps the day to month end."""
    return F.timestamp_add("MONTH", F.lit(n), ts)


def overdue_cutoff(as_of: AsOf = DEFAULT_AS_OF) -> Column:
    """``as_of`` minus one calendar month."""
    return shift_months(clock(as_of), -1)


def is_overdue(as_of: AsOf = DEFAULT_AS_OF, inclusive: bool = False) -> Column:
    """An invoice is overdue when unpaid (NULL is not unpaid) and issued before the cutoff."""
    cutoff = overdue_cutoff(as_of)
    issued = F.col("issue_date") <= cutoff if inclusive else F.col("issue_date") < cutoff
    return (F.col("is_paid") == F.lit(False)) & issued


def is_current(as_of: AsOf = DEFAULT_AS_OF, date_to: str = "date_to") -> Column:
    """A stay is current when it ends after the clock; open-ended stays are not."""
    return F.col(date_to) > clock(as_of)


def month_boundaries(start: Column, end: Column) -> Column:
    """Month boundaries crossed from ``start`` to ``end``, ignoring days."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def months_lived(as_of: AsOf = DEFAULT_AS_OF) -> Column:
    """Months of a stay up to the clock: its end is capped at ``as_of``.

    NULL for an open-ended stay; negative for a stay starting after the clock.
    """
    clk = clock(as_of)
    end = F.when(F.col("date_to") > clk, F.to_date(clk)).otherwise(F.col("date_to"))
    return month_boundaries(F.col("date_from"), end).cast("long")


def ceil_div(col: Column, n: int) -> Column:
    """``ceil(col / n)`` with fractional division, as a long."""
    return F.ceil(col / F.lit(float(n))).cast("long")


def month_start(col: Column) -> Column:
    return F.trunc(col, "month")


def sql_timestamp(as_of: AsOf = DEFAULT_AS_OF) -> str:
    """The clock as a SQL literal, for view text and test SQL."""
    ts = to_datetime(as_of)
    return "localtimestamp()" if ts is None else f"TIMESTAMP_NTZ '{ts.isoformat(sep=' ')}'"


def utc_date(col: str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(col)) / 86400).cast("int"))


def utc_instant(as_of: AsOf = DEFAULT_AS_OF) -> Column:
    """``as_of``, read as UTC, as an instant; the present one when ``None``."""
    ts = to_datetime(as_of)
    if ts is None:
        return F.current_timestamp()
    return F.timestamp_micros(F.lit((ts - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)))
