"""Access to the stored Parquet tables of one collection folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlabels.session import use_utc


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root`` (session pinned to UTC)."""
    use_utc(spark)
    return spark.read.parquet(table_path(root, name))


def stream_source(spark: SparkSession, root: str, name: str) -> tuple[str, str]:
    """Folder and file pattern under which a file stream finds table ``name``.

    A table is one file in ``root`` or a folder of part files.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(root, name))
    status = path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path)
    return (table_path(root, name), "*.parquet") if status.isDirectory() else (root.rstrip("/"), f"{name}.parquet")


# Stored bytes of a micro-batch; small files come together until they reach it.
BATCH_BYTES = 256 * 1024 * 1024


def batch_limit(max_files: int | None = None) -> dict[str, str]:
    """Stream reader option that limits a micro-batch, by size unless a number of files is given.

    Every batch has a fixed cost, so a stream of many small files must not take one each.
    """
    return {"maxFilesPerTrigger": str(max_files)} if max_files else {"maxBytesPerTrigger": str(BATCH_BYTES)}


def load_in_file_order(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table and add ``source_order``, the row's position in file order.

    Hand-maintained tables (registry, landed responses) give meaning to file
    order: the last registry entry wins, the first landed copy of a tile is
    the one read.  The order is (file path, row index in file), which does not
    depend on how Spark splits the scan.
    """
    df = load(spark, root, name)
    return df.withColumn("source_order", file_order())


def file_order() -> Column:
    """A sortable (file path, row index) key for Parquet rows."""
    return F.struct(F.col("_metadata.file_path").alias("file"),
                    F.col("_metadata.row_index").alias("row"))
