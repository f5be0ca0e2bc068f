"""Exports for people: header CSV in a chosen row order, JSON arrays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Quote with '"', double inner quotes, keep surrounding white space, write null
# and empty text as an empty field.
CSV_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}


def export_csv(df: DataFrame, path: str, order_by: list) -> None:
    """One CSV file with a header, rows in ``order_by`` order.

    Meant for small reports (rosters, worklists): the rows are range-sorted and
    gathered into a single file so that file order is the report order.
    """
    df.orderBy(*order_by).coalesce(1).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV report back with every column as text, plus ``line_no`` (1-based)."""
    df = (spark.read.options(**CSV_OPTIONS).option("multiLine", "true")
          .option("inferSchema", "false").csv(path))
    return df.withColumn("line_no", (F.monotonically_increasing_id() + 1).cast("int"))


def export_json_array(df: DataFrame, path: str, order_cols: list[str], left_out: tuple[str, ...] = ()) -> None:
    """A JSON document holding one array of objects, ordered by ``order_cols``, without the columns ``left_out``.

    Meant for small hand-edited configuration (a starter registry): the whole
    document is one text value, written as a single file.
    """
    keyed = df.select(F.struct(*order_cols).alias("k"), F.to_json(F.struct(*[c for c in df.columns if c not in left_out])).alias("j"))
    body = keyed.agg(F.array_sort(F.collect_list(F.struct("k", "j"))).alias("rows")).select(
        F.concat(F.lit("[\n"), F.array_join(F.transform("rows", lambda r: r["j"]), ",\n"),
                 F.lit("\n]")).alias("value"))
    body.coalesce(1).write.mode("overwrite").text(path)
