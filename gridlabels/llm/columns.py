"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def document_key(id_col: str, text_col: str) -> Column:
    """The id, or for a missing id a large number derived from the text, so that such rows come last."""
    derived = F.shiftrightunsigned(F.xxhash64(F.col(text_col)), 2).bitwiseOR(F.lit(1 << 62))
    return F.coalesce(F.col(id_col).cast("long"), derived)


def keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Columns ``key`` (never null), ``id`` and ``text`` of a document table, and nothing else."""
    return docs.select(document_key(id_col, text_col).alias("key"), F.col(id_col).alias("id"),
                       F.col(text_col).cast("string").alias("text"))
