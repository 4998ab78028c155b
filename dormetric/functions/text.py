"""Text rules of the housing schema, as anchored regular expressions.

``\\A`` and ``\\z`` anchor the whole value; ``$`` would also accept a
trailing line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly nine ASCII digits.
PHONE_PATTERN = r"\A[0-9]{9}\z"
# A Latin capital or one of the Polish capitals Ą Ć Ę Ł Ń Ó Ś Ź Ż first.
INITIAL_PATTERN = r"\A[A-ZĄĆĘŁŃÓŚŹŻ]"
# 100-999, optionally A-C, and after a letter optionally 1-4: 101, 101A, 101A2.
ROOM_PATTERN = r"\A[1-9][0-9]{2}([A-C][1-4]?)?\z"


def is_phone(col: Column) -> Column:
    return col.rlike(PHONE_PATTERN)


def normalize_invoice_no(col: Column) -> Column:
    """Invoice numbers as payers write them: spaces trimmed, upper case."""
    return F.upper(F.trim(col))


def key_text(*cols: str) -> Column:
    """Key columns as text joined by ``|``, NULL as empty."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])
