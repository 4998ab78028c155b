"""Money and count result types.

Totals are ``decimal(18,2)`` and counts and scores ``bigint``, whatever width
the engine's own sum would produce.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL_TYPE = "decimal(18,2)"


def total(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c).cast(TOTAL_TYPE)


def total_or_zero(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(c), F.lit(0)).cast(TOTAL_TYPE)


def as_total(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(TOTAL_TYPE)
