"""Small helpers shared by operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count of a dimension (registry, counties, name index) that is
# broadcast; these tables describe utilities and counties, not observations.
DIMENSION_BROADCAST_ROWS = 200_000


def broadcast_dimension(df: DataFrame, max_rows: int = DIMENSION_BROADCAST_ROWS) -> DataFrame:
    """Broadcast a dimension table after checking its size; larger ones are shuffled."""
    return F.broadcast(df) if df.count() <= max_rows else df


def first_copy(df: DataFrame, keys: list[str], order: str = "source_order") -> DataFrame:
    """One row per ``keys``: the first in ``order`` (a two-phase aggregate, no sort)."""
    cols = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*cols), F.col(order)).alias("_first"))
    return picked.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in cols])
