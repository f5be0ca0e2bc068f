"""Closing each collection pass once, while its responses stream in.

A pass closes as soon as every targeted utility is whole, or when its time is up: once a pass
that is ``CLOSE_AFTER`` younger has arrived, or when the stream is declared to have ended.  Its
outage records are assembled and stored at that moment and not before.

The stream keeps one state row for each pass that is open or was closed ahead of its time, and
the time up to which all passes are closed.  The state says since which step a pass has responses,
so a batch reads those of the steps in which its open passes arrived, whatever lies in the store
besides.  Everything
a batch writes carries the number of its step and is replaced when the batch runs again after a
crash, so no pass closes twice.

    responses/step=…   landed responses
    state/step=…       open passes after a step
    closed/step=…      one row for each pass that the step closed
    late/step=…        responses that arrived after their pass had closed
    snapshots, log     records and outcomes of closed passes
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from gridlabels.operators.feeds import assemble as A
from gridlabels.operators.feeds.completion import pass_progress
from gridlabels.operators.feeds.countyfeed import build_county_index
from gridlabels.plans.feeds import store_pass
from gridlabels.session import checkpointed, run_folder, stored_paths, use_utc
from gridlabels.sources.counties import read_counties
from gridlabels.sources.snapshots import STAMP_FORMAT
from gridlabels.sources.tables import batch_limit, file_order, load, load_in_file_order, stream_source
from gridlabels.streaming.landed_passes import PAYLOAD_SCHEMA

CLOSE_AFTER = dt.timedelta(minutes=30)
CLOSED_SCHEMA = "pass_id string, n_targets bigint, n_landed bigint, n_whole bigint, closed_by string"
_STATE_SCHEMA = "pass_id string, closed boolean, all_closed_until timestamp, since int"
_STORED_SCHEMA = T.StructType([*PAYLOAD_SCHEMA.fields, T.StructField("source_order", T.StructType(
    [T.StructField("file", T.StringType()), T.StructField("row", T.LongType())]))])
_BEGINNING = dt.datetime(1970, 1, 1)


class PassCloser:
    """Takes batches of landed responses and closes the passes that are complete or due.

    ``targets`` names the utilities that each pass set out to collect, ``registry`` (with
    ``source_order``) their platforms.  ``out`` is a folder that all executors share; a closer
    that is made again for the same folder goes on where the last one stopped.
    """

    def __init__(self, spark: SparkSession, targets: DataFrame, registry: DataFrame, county_index: DataFrame, out: str,
                 close_after: dt.timedelta = CLOSE_AFTER) -> None:
        self.spark, self.targets, self.registry, self.county_index = use_utc(spark), targets, registry, county_index
        self.out, self.close_after = out.rstrip("/"), close_after

    def take(self, batch: DataFrame, batch_id: int) -> None:
        """One micro-batch of responses (with ``source_order``); may be repeated with the same number."""
        self._advance(2 * batch_id, batch)

    def end(self) -> None:
        """Close everything that is still open: no more responses will come."""
        last = self._last_step(before=None)
        self._advance(last + 1 if last % 2 == 0 else last, None)

    def closed(self) -> DataFrame:
        """All closed passes: ``n_targets``, ``n_landed``, ``n_whole`` and ``closed_by`` (complete or timeout)."""
        return self._read("closed", CLOSED_SCHEMA)

    def late(self) -> DataFrame:
        """Responses that arrived after their pass had closed, without their bodies."""
        return self._read("late", "pass_id string, utility_id string, kind string, quadkey string, page_offset int, http_status int")

    def _advance(self, step: int, batch: DataFrame | None) -> None:
        before = self._last_step(before=step)
        state = self.spark.read.schema(_STATE_SCHEMA).parquet(f"{self.out}/state/step={before}").collect() if before >= 0 else []
        closed_until = max((r.all_closed_until for r in state), default=_BEGINNING)
        # open passes, with the step that brought their first responses
        open_passes = {r.pass_id: r.since for r in state if r.pass_id and not r.closed}
        early = {r.pass_id for r in state if r.pass_id and r.closed}
        arrived = set()
        if batch is not None:
            batch = batch.persist()
            arrived = {r.pass_id for r in batch.select("pass_id").distinct().collect()}
            # only a pass that isn't open and whose time was up can have closed in an earlier step
            asked = [p for p in arrived - open_passes.keys() - early if _stamp(p) <= closed_until]
            known = self._of(self.closed().where(F.col("step") < step), asked).select("pass_id").collect() if asked else []
            gone = early | {r.pass_id for r in known}
            self._write(self._of(batch, gone).select("pass_id", "utility_id", "kind", "quadkey", "page_offset", "http_status"), "late", step)
            self._write(self._of(batch, gone, "left_anti"), "responses", step)
            batch.unpersist()
            arrived -= gone
            open_passes = dict.fromkeys(arrived, step) | open_passes
            until = max([closed_until, *(_stamp(p) - self.close_after for p in arrived)])
        else:
            until = dt.datetime.max
        stamp = F.coalesce(F.try_to_timestamp("pass_id", F.lit(STAMP_FORMAT)), F.lit(_BEGINNING))
        silent = self.targets.where((stamp > closed_until) & (stamp <= until)) if closed_until > _BEGINNING else self.targets.where(stamp <= until)
        silent_ids = {r.pass_id for r in silent.select("pass_id").distinct().collect()} - open_passes.keys() - early
        due = {p for p in open_passes if _stamp(p) <= until} | silent_ids
        closing = self._close(arrived | due, open_passes, due, step)
        if batch is None:  # passes that come after all, when the stream goes on, have their own time
            until = max([closed_until, *map(_stamp, due)])
        left = [(p, False, since) for p, since in open_passes.items() if p not in closing]
        left += [(p, True, None) for p in (closing | early) if _stamp(p) > until]
        rows = [(p, closed, until, since) for p, closed, since in left or [(None, None, None)]]
        self._write(self.spark.createDataFrame(rows, _STATE_SCHEMA).coalesce(1), "state", step)

    def _close(self, asked: set[str], landed: dict[str, int], due: set[str], step: int) -> set[str]:
        """Close those of the asked passes that are due or complete, and store their records."""
        if not asked:
            return set()
        progress = pass_progress(self._responses(asked, landed, step), self._of(self.targets, asked), self.registry)
        due_passes = self._frame(due).withColumn("due", F.lit(True))
        complete = (F.col("n_targets") > 0) & (F.col("n_whole") == F.col("n_targets"))
        found = checkpointed(progress.join(F.broadcast(due_passes), "pass_id", "left")
                             .withColumn("closed_by", F.when(complete, "complete").when(F.col("due"), "timeout"))
                             .where("closed_by IS NOT NULL").drop("due"))
        closing = {r.pass_id for r in found.select("pass_id").collect()}
        if closing:
            responses = self._responses(closing, landed, step)
            records, log = A.assemble(responses, self.registry, self.county_index)
            silent = A.silent_units(self._of(self.targets, closing), responses, self.registry)
            store_pass(records, log.unionByName(silent), self.out)
        # the step counts as done for a pass only with this row, after its records are stored
        self._write(found, "closed", step)
        return closing

    def _responses(self, passes: set[str], landed: dict[str, int], step: int) -> DataFrame:
        """Stored responses of some passes; steps before the first of them are not read."""
        some = passes & landed.keys()
        if not some:
            return self.spark.createDataFrame([], _STORED_SCHEMA)
        first = min(landed[p] for p in some)
        steps = [s for s in self._steps("responses") if first <= s <= step]
        return self._of(self.spark.read.schema(_STORED_SCHEMA).parquet(*[f"{self.out}/responses/step={s}" for s in steps]), some)

    def _frame(self, passes: Collection[str]) -> DataFrame:
        return self.spark.createDataFrame([(p,) for p in passes], "pass_id string")

    def _of(self, rows: DataFrame, passes: Collection[str], how: str = "left_semi") -> DataFrame:
        """The rows of some passes, or with ``left_anti`` all others."""
        return rows.join(F.broadcast(self._frame(passes)), "pass_id", how)

    def _write(self, rows: DataFrame, table: str, step: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.out}/{table}/step={step}")

    def _read(self, table: str, schema: str) -> DataFrame:
        if not self._exists(f"{self.out}/{table}"):
            return self.spark.createDataFrame([], f"{schema}, step int")
        return self.spark.read.schema(f"{schema}, step int").parquet(f"{self.out}/{table}")

    def _last_step(self, before: int | None) -> int:
        """The last step whose state is stored, or -1."""
        return max((s for s in self._steps("state") if before is None or s < before), default=-1)

    def _steps(self, table: str) -> list[int]:
        """Steps that have written a table to its end."""
        found = stored_paths(self.spark, f"{self.out}/{table}/step=*/_SUCCESS")
        return [int(p.split("/step=")[-1].removesuffix("/_SUCCESS")) for p in found]

    def _exists(self, name: str) -> bool:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(name)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path)


def _stamp(pass_id: str) -> dt.datetime:
    """The time in a pass id; a pass without one counts as very old."""
    try:
        return dt.datetime.strptime(pass_id, "%Y%m%dT%H%M%SZ")
    except ValueError:
        return _BEGINNING


def start_pass_completion(closer: PassCloser, source: str, checkpoint: str, every: str | None = None, glob: str | None = None,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start closing the passes of the response files in ``source``.

    With ``every`` (such as ``"15 minutes"``) the query looks for new files at that interval until it
    is stopped.  Without it the query ends when it has taken all files; ``closer.end()`` then
    closes what is open.  Started again with the same checkpoint, it takes only new files.
    """
    reader = closer.spark.readStream.schema(PAYLOAD_SCHEMA).options(**batch_limit(max_files_per_trigger))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    writer = reader.parquet(source).withColumn("source_order", file_order()).writeStream.foreachBatch(closer.take).option("checkpointLocation", checkpoint)
    return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()


def stream_pass_completion(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream the stored responses, close every pass once and return the closed passes."""
    out = out or run_folder(spark, "pass_completion")
    index = build_county_index(read_counties(load(spark, root, "county_shapes")))
    closer = PassCloser(spark, load(spark, root, "pass_targets"), load_in_file_order(spark, root, "utility_registry"), index, out)
    source, glob = stream_source(spark, root, "map_payloads")
    start_pass_completion(closer, source, f"{out}/_checkpoint", glob=glob).awaitTermination()
    closer.end()
    return closer.closed().drop("step")
