"""The outage snapshot store: records by collection pass.

Every write puts its records into a folder of its own, by date, and then lists its passes.
The last write that lists a pass holds all its records, so writing a pass again replaces
exactly that pass, and readers see each pass as it was before or as it is now.  The list
has every pass, empty ones included, because cadence audits must count passes that found no
outages.  ``pack_snapshots`` brings the files of a day's passes together.  Files of replaced
passes stay in the store; readers leave them out.

    records/write_id=…/obs_date=…/own_pass=…   records of a write; own_pass names the pass of files that hold only one
    passes/write_id=…                          passes of a write
    packed/…, packings/…                       packed records, and lists of the packed passes
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from functools import partial, reduce
from itertools import groupby
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlabels.functions.timeparse import bound_literal, parse_utc
from gridlabels.operators.common import broadcast_dimension
from gridlabels.session import stored_paths

RECORD_SCHEMA = T.StructType([
    T.StructField("pass_id", T.StringType()),
    T.StructField("utility_id", T.StringType()),
    T.StructField("observed_at", T.TimestampType()),
    T.StructField("customers_out", T.LongType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("area_name", T.StringType()),
    T.StructField("source_platform", T.StringType()),
    T.StructField("raw_id", T.StringType()),
])
RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]
_STORED_SCHEMA = T.StructType([*RECORD_SCHEMA.fields, T.StructField("write_id", T.StringType()), T.StructField("obs_date", T.DateType())])

# Name of a snapshot file: 'snapshot_' + UTC stamp yyyyMMdd'T'HHmmss'Z' + '.parquet'.
SNAPSHOT_NAME = r"^snapshot_([0-9]{8}T[0-9]{6}Z)\.parquet\z"
STAMP_FORMAT = "yyyyMMdd'T'HHmmssX"


def nan_to_null(col: str):
    c = F.col(col)
    return F.when(~F.isnan(c), c)


def read_snapshots(records: DataFrame) -> DataFrame:
    """Typed record table: observed_at parsed as UTC, NaN coordinates as null.

    Repeats are kept.  An empty input is an error, not an empty result.
    """
    if records.isEmpty():
        raise ValueError("no outage snapshots to read")
    return records.select(
        "pass_id", "utility_id", parse_utc("observed_at").alias("observed_at"),
        "customers_out", nan_to_null("latitude").alias("latitude"),
        nan_to_null("longitude").alias("longitude"),
        "area_name", "source_platform", "raw_id")


def filter_window(records: DataFrame, start=None, end=None) -> DataFrame:
    """Records observed within [start, end]; either bound may be omitted.

    A date-only bound means 00:00:00 UTC.  With no bound at all, rows with an
    unparsable time are kept; with any bound they fail the comparison.
    """
    typed = records
    if dict(records.dtypes).get("observed_at") == "string":
        typed = read_snapshots_unchecked(records)
    return typed.where(observed_within("observed_at", start, end))


def observed_within(observed_at: str | Column, start=None, end=None) -> Column:
    """Whether a time, as text or timestamp, lies in [start, end]; see ``filter_window``."""
    time, cond = parse_utc(observed_at), F.lit(True)
    lo, hi = bound_literal(start), bound_literal(end)
    if lo is not None:
        cond = cond & (time >= lo)
    if hi is not None:
        cond = cond & (time <= hi)
    return F.coalesce(cond, F.lit(False))


def read_snapshots_unchecked(records: DataFrame) -> DataFrame:
    return records.select(
        "pass_id", "utility_id", parse_utc("observed_at").alias("observed_at"),
        "customers_out", nan_to_null("latitude").alias("latitude"),
        nan_to_null("longitude").alias("longitude"),
        "area_name", "source_platform", "raw_id")


# Columns of a snapshot file as they are read; times may be text or timestamps.
_FILE_TYPES = {"utility_id": pa.string(), "observed_at": pa.string(), "customers_out": pa.int64(), "latitude": pa.float64(),
               "longitude": pa.float64(), "area_name": pa.string(), "source_platform": pa.string(), "raw_id": pa.string()}


def read_snapshot_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Records of all files ``snapshot_<pass_id>.parquet`` in a folder; other files are ignored.

    Every file has types of its own (a column without values has none), which one Spark
    scan cannot bring together, so tasks read their files one by one and cast the columns.
    A folder without snapshot files is an error.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "snapshot_*.parquet").load(folder)
             .select("path", "length"))
    n_files = files.count()
    if not n_files:
        raise ValueError(f"no snapshot files in {folder}")
    spread = files.select("path").repartition(min(n_files, 4 * spark.sparkContext.defaultParallelism))
    schema = "pass_id string, " + ", ".join(f"{c} {_SPARK_NAMES[t]}" for c, t in _FILE_TYPES.items())
    return read_snapshots_unchecked(spread.mapInArrow(_read_files, schema))


_SPARK_NAMES = {pa.string(): "string", pa.int64(): "bigint", pa.float64(): "double"}


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for uri in batch.column("path").to_pylist():
            store, path = pa.fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))
            pass_id = path.rsplit("/", 1)[-1].removeprefix("snapshot_").removesuffix(".parquet")
            with store.open_input_file(path) as file:
                for part in pq.ParquetFile(file).iter_batches():
                    known = dict(zip(part.schema.names, part.columns, strict=True))
                    columns = [known[c].cast(t) if c in known else pa.nulls(part.num_rows, t) for c, t in _FILE_TYPES.items()]
                    ids = pa.array([pass_id] * part.num_rows, pa.string())
                    yield pa.RecordBatch.from_arrays([ids, *columns], names=["pass_id", *_FILE_TYPES])


def pass_times(file_names: DataFrame, name_col: str = "file_name") -> DataFrame:
    """Pass stamps from snapshot file names; other names are ignored."""
    stamp = F.regexp_extract(F.col(name_col), SNAPSHOT_NAME, 1)
    ts = F.try_to_timestamp(stamp, F.lit(STAMP_FORMAT))
    return (file_names.select(stamp.alias("pass_id"), ts.alias("pass_ts"))
            .where((F.col("pass_id") != "") & F.col("pass_ts").isNotNull()))


def pass_date() -> Column:
    """The date in a pass id; passes without one share a date."""
    return F.coalesce(F.to_date(F.try_to_timestamp("pass_id", F.lit(STAMP_FORMAT))), F.lit("1970-01-01").cast("date"))


def write_snapshot(records: DataFrame, passes: DataFrame, path: str, together: bool = False) -> str:
    """Store records by pass and record every pass (idempotent per pass).  Returns the name of the write.

    ``records`` has the record columns with ``pass_id``; ``passes`` has
    ``pass_id, pass_ts``.  Records of a pass missing from ``passes`` still get
    a pass row, with null pass_ts.  A pass row also names the first and last observation of
    its records.

    Each pass gets files of its own.  With ``together`` the passes of a day share files, which
    is much faster for many passes; they can be replaced one by one all the same.
    """
    typed = records.select(
        "pass_id", "utility_id", parse_utc(F.col("observed_at").cast("string")).alias("observed_at")
        if dict(records.dtypes).get("observed_at") == "string" else F.col("observed_at"),
        "customers_out", "latitude", "longitude", "area_name", "source_platform", "raw_id")
    write_id = f"{_last_write(records.sparkSession, path) + 1:08d}-{uuid.uuid4().hex}"
    folder, dated = f"{path}/records/write_id={write_id}", typed.withColumn("obs_date", pass_date())
    uri = None if together else _arrow_folder(records.sparkSession, folder)
    # no reader looks into the folder before its passes are listed, so tasks may put their files there themselves
    if uri:
        dated.repartition("pass_id").sortWithinPartitions("pass_id").mapInArrow(partial(_write_passes, uri), "n_rows bigint").count()
    else:
        # rows of a file come together, so that there are few; large ones are split again
        (dated.withColumn("own_pass", F.lit(None).cast("string") if together else F.col("pass_id"))
         .hint("rebalance", "obs_date" if together else "pass_id")
         .write.option("mapreduce.fileoutputcommitter.algorithm.version", "2").partitionBy("obs_date", "own_pass").parquet(folder))
    counts = typed.groupBy("pass_id").agg(F.count(F.lit(1)).alias("n_rows"), F.min("observed_at").alias("first_observed"),
                                          F.max("observed_at").alias("last_observed"))
    known = passes.groupBy("pass_id").agg(F.max("pass_ts").alias("pass_ts"))
    pass_rows = (known.join(counts, "pass_id", "full")
                 .select("pass_id", "pass_ts", F.coalesce("n_rows", F.lit(0)).alias("n_rows"), "first_observed", "last_observed")
                 .withColumn("obs_date", pass_date()))
    pass_rows.hint("rebalance").write.parquet(f"{path}/passes/write_id={write_id}")
    return write_id


def _arrow_folder(spark: SparkSession, folder: str) -> str | None:
    """Make a folder and give its full address, or None for a store that Arrow can't write to."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    uri = re.sub(r"^file:/+", "file:///", path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toUri().toString())
    try:
        store, place = pa.fs.FileSystem.from_uri(uri)
        store.create_dir(place)
    except (pa.ArrowException, OSError):
        return None
    return uri


def _write_passes(uri: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Write each pass, whose rows follow one another, to a file of its own; gives their row counts.

    Spark's writer takes many times longer for a small file.  A file gets its name, which depends
    on the pass alone, once it is whole, so a task that runs again replaces its files.
    """
    store, base = pa.fs.FileSystem.from_uri(uri)
    runs = (run for batch in batches for run in _runs_of_passes(batch))
    for (day, pass_id), parts in groupby(runs, key=lambda run: run[0]):
        folder = f"{base}/obs_date={day}/own_pass={quote(pass_id, safe='') if pass_id else '__HIVE_DEFAULT_PARTITION__'}"
        store.create_dir(folder)
        unfinished, n_rows, writer = f"{folder}/_{uuid.uuid4().hex}", 0, None
        with store.open_output_stream(unfinished) as file:
            for _, part in parts:
                writer = writer or pq.ParquetWriter(file, part.schema)
                writer.write_batch(part)
                n_rows += part.num_rows
            writer.close()
        store.move(unfinished, f"{folder}/{'unnamed' if pass_id is None else 'pass'}.parquet")
        yield pa.RecordBatch.from_pydict({"n_rows": [n_rows]})


def _runs_of_passes(batch: pa.RecordBatch) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """The stretches of a batch that belong to one pass, each with its date and pass."""
    start, runs = 0, pc.run_end_encode(batch.column("pass_id"))
    for end, pass_id in zip(runs.run_ends.to_pylist(), runs.values.to_pylist(), strict=True):
        yield (batch.column("obs_date")[start].as_py(), pass_id), batch.slice(start, end - start).select(RECORD_COLUMNS)
        start = end


def _last_write(spark: SparkSession, path: str) -> int:
    """Number of the last write to a store, or 0."""
    names = (p.rstrip("/").rsplit("/write_id=", 1)[1] for p in stored_paths(spark, f"{path}/passes/write_id=*"))
    return max((int(n.split("-")[0]) for n in names), default=0)


_PASS_COLUMNS = ["pass_ts", "n_rows", "first_observed", "last_observed", "obs_date", "write_id"]
_PASS_SCHEMA = ("pass_id string, pass_ts timestamp, n_rows bigint, first_observed timestamp, last_observed timestamp, "
                "obs_date date, write_id string")


def _stored_passes(spark: SparkSession, path: str) -> DataFrame:
    """Every pass as its last write left it."""
    rows = spark.read.schema(_PASS_SCHEMA).parquet(f"{path}/passes")
    return rows.groupBy("pass_id").agg(F.max_by(F.struct(*_PASS_COLUMNS), "write_id").alias("last")).select("pass_id", "last.*")


def read_snapshot_store(spark: SparkSession, path: str, start=None, end=None, with_file: bool = False) -> tuple[DataFrame, DataFrame]:
    """(records, passes) of a snapshot store written by ``write_snapshot``.

    ``with_file`` adds the column ``file``, the path of the file that holds the record.

    With ``start`` or ``end`` the records are those observed within the bounds, as in
    ``filter_window``.  Only the dates whose passes hold such records are read, also where a record
    was observed on another day than its pass.
    """
    passes = _stored_passes(spark, path)
    held, dates = passes.where("n_rows > 0"), None
    bounded = start is not None or end is not None
    if bounded:
        if start is not None:
            held = held.where(F.col("last_observed") >= bound_literal(start))
        if end is not None:
            held = held.where(F.col("first_observed") <= bound_literal(end))
        dates = [r.obs_date for r in held.select("obs_date").distinct().collect()]
    records = _rows_of(spark, path, held, dates).select(*RECORD_COLUMNS, *["file"] * with_file)
    if bounded:
        records = records.where(observed_within("observed_at", start, end))
    return records, passes.select("pass_id", "pass_ts", "n_rows")


def _rows_of(spark: SparkSession, path: str, passes: DataFrame, dates: list | None) -> DataFrame:
    """Rows of some passes, packed or not, with ``obs_date`` and ``file``; with ``dates`` only those partitions are read."""
    packed, loose = _packed_passes(spark, path, passes)
    parts = [_stored_rows(spark, [folder], folder, those, ["obs_date", "pass_id"], dates) for folder, those in packed]
    # only the folders of writes that still count are listed
    writes = sorted(r.write_id for r in loose.select("write_id").distinct().collect())
    if writes or not parts:
        base = f"{path}/records"
        parts.insert(0, _stored_rows(spark, [f"{base}/write_id={w}" for w in writes] or [base], base, loose, ["write_id", "pass_id"], dates))
    return reduce(DataFrame.unionByName, parts)


def _stored_rows(spark: SparkSession, folders: list[str], base: str, passes: DataFrame, keys: list[str], dates: list | None) -> DataFrame:
    rows = spark.read.schema(_STORED_SCHEMA).option("basePath", base).parquet(*folders).withColumn("file", F.col("_metadata.file_path"))
    if dates is not None:
        rows = rows.where(F.col("obs_date").isin(dates))
    return rows.join(broadcast_dimension(passes.select(*keys)), keys, "left_semi").select(*RECORD_COLUMNS, "obs_date", "file")


def _packed_passes(spark: SparkSession, path: str, passes: DataFrame) -> tuple[list[tuple[str, DataFrame]], DataFrame]:
    """Packed folders with those of ``passes`` to be read from them, and the passes to be read from files of their own.

    A pass that was written again after packing has another write id and files of its own.
    """
    latest = _latest_packing(spark, path)
    if latest is None:
        return [], passes
    manifest = spark.read.schema("pass_id string, write_id string, folder string").parquet(f"{path}/packings/{latest}")
    folders = sorted(r.folder for r in manifest.select("folder").distinct().collect())
    listed = [(f"{path}/packed/{f}", passes.join(manifest.where(F.col("folder") == f), ["pass_id", "write_id"], "left_semi")) for f in folders]
    return listed, passes.join(manifest, ["pass_id", "write_id"], "left_anti")


def _latest_packing(spark: SparkSession, path: str) -> str | None:
    """Name of the last finished packing."""
    root = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/packings")
    store = root.getFileSystem(spark._jsc.hadoopConfiguration())
    if not store.exists(root):
        return None
    finished = [s.getPath().getName() for s in store.listStatus(root) if store.exists(spark._jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS"))]
    return max(finished, default=None)


def pack_snapshots(spark: SparkSession, path: str, max_file_rows: int = 8_000_000) -> int:
    """Pack the passes that have files of their own into few files a day.  Returns how many passes were packed.

    Packed files are new ones beside the old.  A list of the packed passes, written last, makes
    readers use them: before it they see the store as it was, afterwards as it is, and a packing
    that breaks off changes nothing.  Passes stay replaceable: one that is written again counts
    instead of its packed rows.  Days that gain passes are packed again as a whole.
    """
    passes = _stored_passes(spark, path).where("n_rows > 0")
    _, loose = _packed_passes(spark, path, passes)
    days = [r.obs_date for r in loose.select("obs_date").distinct().collect()]
    if not days:
        return 0
    latest, number = _latest_packing(spark, path), loose.count()
    name = f"{int(latest or 0) + 1:08d}"
    touched = passes.where(F.col("obs_date").isin(days))
    rows = _rows_of(spark, path, touched, days)
    files = touched.groupBy("obs_date").agg(F.ceil(F.sum("n_rows") / max_file_rows).alias("files"))
    part = F.pmod(F.xxhash64("pass_id", "utility_id", "raw_id"), "files")
    folder = f"{name}-{uuid.uuid4().hex}"
    (rows.drop("file").join(F.broadcast(files), "obs_date").repartition("obs_date", part).drop("files").sortWithinPartitions("obs_date", "pass_id")
     .write.partitionBy("obs_date").parquet(f"{path}/packed/{folder}"))
    manifest = touched.select("pass_id", "write_id", F.lit(folder).alias("folder"))
    if latest is not None:
        old = spark.read.schema("pass_id string, write_id string, folder string").parquet(f"{path}/packings/{latest}")
        manifest = manifest.unionByName(old.join(touched, "pass_id", "left_anti"))
    manifest.coalesce(1).write.parquet(f"{path}/packings/{name}")
    return number


def write_by_utility(records: DataFrame, path: str, replaced: DataFrame | None = None) -> None:
    """Store records by utility.

    With ``replaced`` (a table of utility_id) only those utilities are replaced and all others
    stay untouched.  Each of them gets a row without a pass, so that one that has no records
    any more loses its old ones too; ``read_by_utility`` leaves such rows out.
    """
    if replaced is not None:
        records = records.unionByName(replaced.select("utility_id"), allowMissingColumns=True)
    (records.write.mode("overwrite").option("partitionOverwriteMode", "static" if replaced is None else "dynamic")
     .partitionBy("utility_id").parquet(path))


def read_by_utility(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RECORD_SCHEMA).parquet(path).where("pass_id IS NOT NULL").select(*RECORD_COLUMNS)
