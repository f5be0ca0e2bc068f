"""Encoded-polyline decoding as Spark array expressions.

The format: each value is a run of 5-bit groups offset by 63; characters '_'
to '~' carry a group and continue the value, '?' to '^' carry the last group.
Values are zigzag-signed deltas, alternately latitude and longitude, summed
from zero and divided by 10**precision.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values summed together; even, as latitudes and longitudes alternate.
_BLOCK = 256


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _deltas(s: Column) -> Column:
    """array<double> of signed deltas, or null if the text is malformed.

    Malformed: a character outside '?'..'~', an unterminated last value or an odd
    number of values.  Doubles hold every delta of a real place exactly, and longer
    values do not overflow.
    """
    tokens = F.regexp_extract_all(s, F.lit(r"([_-~]*[?-^])"), 1)
    # Groups are little-endian 5-bit digits: fold them from the last character (Horner).
    groups = F.transform(tokens, lambda t: F.aggregate(
        F.reverse(F.split(t, "", -1)), F.lit(0.0),
        lambda acc, ch: acc * 32 + (F.ascii(ch) - 63).bitwiseAND(31)))
    deltas = F.transform(groups, lambda v: F.when(v % 2 == 1, -(v + 1) / 2).otherwise(v / 2))
    valid = (s.rlike(r"^([?-~]*[?-^])?\z") & (F.size(tokens) % 2 == 0))
    return F.when(valid, deltas)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often and deep inside lambdas it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running_sums(col: str | Column) -> Column:
    """array<double> of running sums [lat0, lon0, lat1, lon1, …], or null if malformed.

    An array that grows by one is copied each time, so sums are taken in blocks of fixed length
    and shifted by the totals before them: time grows with the length, not with its square.
    """
    def last(values: Column, back: int) -> Column:
        return F.get(values, F.size(values) - back)

    def block_sums(deltas: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.size(deltas), F.lit(_BLOCK)), lambda at: at < F.size(deltas))
        return F.transform(starts, lambda at: F.aggregate(
            F.slice(deltas, at + 1, F.lit(_BLOCK)), F.array().cast("array<double>"),
            lambda acc, x: F.concat(acc, F.array(x + F.coalesce(last(acc, 2), F.lit(0.0))))))

    def shifted(sums: Column) -> Column:
        origin = F.array(F.struct(F.lit(0.0).alias("lat"), F.lit(0.0).alias("lon")))
        before = F.aggregate(sums, origin, lambda acc, block: F.concat(acc, F.array(F.struct(
            (last(acc, 1)["lat"] + last(block, 2)).alias("lat"), (last(acc, 1)["lon"] + last(block, 1)).alias("lon")))))
        # there is one total more than blocks
        return F.flatten(F.zip_with(sums, _let(before, lambda b: F.slice(b, 1, F.size(b) - 1)), lambda block, by: F.transform(
            block, lambda x, i: x + F.when(i % 2 == 0, by["lat"]).otherwise(by["lon"]))))

    return _let(_let(_deltas(_c(col)), block_sums), shifted)


def vertices(col: str | Column, precision: int = 5) -> Column:
    """array<struct<lat, lon>> of all vertices, or null if malformed."""
    def pairs(sums: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.size(sums), F.lit(2)), lambda i: i < F.size(sums))
        return F.transform(starts, lambda i: F.struct((F.get(sums, i) / vertex_scale(precision)).alias("lat"),
                                                      (F.get(sums, i + 1) / vertex_scale(precision)).alias("lon")))

    return _let(running_sums(col), pairs)


def vertex_scale(precision: int = 5) -> Column:
    return F.lit(float(10 ** precision))


def first_vertex(col: str | Column, precision: int = 5) -> tuple[Column, Column]:
    """(lat, lon) of the first vertex; null when malformed or empty."""
    deltas = _deltas(_c(col))
    return F.get(deltas, F.lit(0)) / vertex_scale(precision), F.get(deltas, F.lit(1)) / vertex_scale(precision)
