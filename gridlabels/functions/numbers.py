"""Counts read from loosely typed feed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough to hold every 64-bit integer part plus a fraction.
_DECIMAL = "decimal(38,18)"
# Digits of a fraction beyond this scale would round; they are cut instead.
_LONG_FRACTION = r"(\.\d{18})\d+"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def count_from_text(col: str | Column) -> Column:
    """Numeric text read as a decimal and truncated toward zero, else null.

    Values outside the 64-bit range, infinities, 'NaN' and text that is not a
    plain decimal number (commas, '1d', '0x10', '1_000') give null.
    """
    return F.regexp_replace(_c(col), _LONG_FRACTION, "$1").try_cast(_DECIMAL).try_cast("bigint")


def count_from_variant(col: str | Column) -> Column:
    """A JSON number or numeric JSON text as a truncated 64-bit count, else null.

    Booleans, objects, lists and non-numeric text give null.
    """
    v = _c(col)
    kind = F.schema_of_variant(v)
    return (F.when(kind.isin("BOOLEAN", "VOID") | kind.startswith("OBJECT")
                   | kind.startswith("ARRAY"), F.lit(None).cast("bigint"))
            .otherwise(count_from_text(F.try_variant_get(v, "$", "string"))))


def is_infinite_variant(col: str | Column) -> Column:
    """The value is an infinite number or text that reads as one."""
    v = _c(col)
    d = F.try_variant_get(v, "$", "double")
    return (F.schema_of_variant(v) != "BOOLEAN") & d.isNotNull() & (F.abs(d) == F.lit(float("inf")))
