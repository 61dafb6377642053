"""Event-time pattern jobs with an exact arrival-order watermark.

The alert jobs decide lateness row by row: the watermark before an event is
the greatest event time among the events that arrived before it, minus an
out-of-order allowance, and an event at or below it is late.  Spark's own
streaming watermark advances only between micro-batches, so it would keep
late rows that share a micro-batch with the row that made them late.  These
jobs therefore run each micro-batch through ``foreachBatch`` with DataFrame
operations:

1. Files need not land in arrival order, so a batch's rows are only held at
   first.  They are taken further once no earlier arrival can come: at the end
   of the input, or, with ``hold_ms``, when arrivals are that much further on.
   A row that arrives behind those already taken goes to a side output and changes nothing else.
2. The rows taken are put in arrival order with the ordered scan, and each
   row's watermark is the running maximum of earlier event times (carried over
   from those taken before) minus the allowance.  Late rows go to the late
   output.
3. On-time rows join the pattern's buffered rows.  Rows at or below the new
   watermark are released: no on-time row can arrive before them any more, so
   their order is final.  The pattern runs over released rows plus its small
   per-key context (the last row of a user, open creations, the last day of
   spends, open windows) and emits what is now decided.
4. Undecided rows and context are written as the state of this batch id.

Every output and state folder is named by batch id and overwritten when a
batch is retried, so a restarted job neither loses nor repeats results.  At
the end of a finite input, ``flush`` decides everything still held or buffered.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.timefn import sliding_starts_ms, window_start_ms
from tidepool.operators.patterns import consecutive_pairs, followed_by, repeated_within_starts
from tidepool.operators.sequence import ordered_scan
from tidepool.operators.windows import ordered_values
from tidepool.streaming.runner import RunningJob, read_output, start


@dataclass(frozen=True)
class Pattern:
    """A pattern's state layout and its step over one micro-batch.

    ``step(state, on_time, watermark, final)`` returns (emitted rows, new
    state), optionally followed by a list of intermediate DataFrames both are
    computed from; those are persisted for the micro-batch and released after
    it is written.  ``watermark`` is None before any event and when ``final``
    releases all.
    """

    input_schema: str
    state_schema: str
    output_schema: str
    step: Callable[..., tuple]


def _released(pool: DataFrame, ts: str, watermark: int | None, final: bool) -> Column:
    if final:
        return F.lit(True)
    if watermark is None:
        return F.col("is_ctx")
    return F.col("is_ctx") | (F.col(ts) <= F.lit(watermark))


# ---------------------------------------------------------------- patterns

def consecutive_fail_pattern(gap_ms: int = 5_000) -> Pattern:
    """Two directly consecutive failures of a user less than ``gap_ms`` apart."""
    state = "user_id bigint, log_id bigint, ts_ms bigint, state string, is_ctx boolean"
    output = "user_id bigint, first_log_id bigint, second_log_id bigint, first_ts_ms bigint, second_ts_ms bigint"

    def step(st, on_time, wm, final):
        fresh = on_time.where(F.col("user_id").isNotNull())
        pool = st.unionByName(fresh.select("user_id", "log_id", "ts_ms", "state", F.lit(False).alias("is_ctx")))
        rel = _released(pool, "ts_ms", wm, final)
        released, kept = pool.where(rel), pool.where(~rel)
        fail = F.col("state") == F.lit("fail")
        pairs = consecutive_pairs(released, ["user_id"], ["ts_ms", "log_id"], fail, fail, "ts_ms", gap_ms, carry=["is_ctx"])
        emitted = pairs.where(~F.col("second_is_ctx")).select(
            "user_id", "first_log_id", "second_log_id", "first_ts_ms", "second_ts_ms"
        )
        last = released.groupBy("user_id").agg(F.max(F.struct("ts_ms", "log_id", "state")).alias("r"))
        context = last.select("user_id", "r.log_id", "r.ts_ms", "r.state", F.lit(True).alias("is_ctx"))
        return emitted, context.unionByName(kept)

    return Pattern("user_id bigint, log_id bigint, ts_ms bigint, state string", state, output, step)


def pay_timeout_pattern(within_ms: int = 600_000) -> Pattern:
    """Each creation with the first later payment within ``within_ms``, or a timeout."""
    state = "order_id bigint, log_id bigint, ts_ms bigint, state string, is_ctx boolean"
    output = "order_id bigint, create_log_id bigint, create_ts_ms bigint, outcome string, pay_log_id bigint"

    def step(st, on_time, wm, final):
        fresh = on_time.where(F.col("order_id").isNotNull())
        pool = st.unionByName(fresh.select("order_id", "log_id", "ts_ms", "state", F.lit(False).alias("is_ctx")))
        rel = _released(pool, "ts_ms", wm, final)
        released, kept = pool.where(rel), pool.where(~rel)
        creates = followed_by(
            released, ["order_id"], ["ts_ms", "log_id"], F.col("state") == F.lit("create"),
            F.col("state") == F.lit("pay"), "ts_ms", within_ms, ["log_id", "ts_ms"],
        ).persist()
        # Undecided while no pay is released and a future on-time pay could still come in time.
        if final:
            expired = F.lit(True)
        elif wm is None:
            expired = F.lit(False)
        else:
            expired = F.lit(wm) - F.col("ts_ms") >= F.lit(within_ms - 1)
        decided = F.col("end_log_id").isNotNull() | expired
        emitted = creates.where(decided).select(
            "order_id", F.col("log_id").alias("create_log_id"), F.col("ts_ms").alias("create_ts_ms"),
            F.when(F.col("matched"), F.lit("paid")).otherwise(F.lit("timeout")).alias("outcome"),
            F.when(F.col("matched"), F.col("end_log_id")).alias("pay_log_id"),
        )
        pending = creates.where(~decided).select("order_id", "log_id", "ts_ms", "state", F.lit(True).alias("is_ctx"))
        return emitted, pending.unionByName(kept), [creates]

    return Pattern("order_id bigint, log_id bigint, ts_ms bigint, state string", state, output, step)


def spend_burst_pattern(min_count: int = 5, within_ms: int = 86_400_000) -> Pattern:
    """Starts of ``min_count`` or more positive spends of an account within ``within_ms``."""
    state = "uid string, log_id bigint, ts_ms bigint, is_ctx boolean"
    output = "uid string, start_log_id bigint, start_ts_ms bigint, qualifying_rows bigint, matches bigint"

    def step(st, on_time, wm, final):
        positive = (F.col("money") > F.lit(0.0)) & ~F.isnan(F.col("money"))
        fresh = on_time.where(positive).select("uid", "log_id", "ts_ms", F.lit(False).alias("is_ctx"))
        pool = st.unionByName(fresh)
        rel = _released(pool, "ts_ms", wm, final)
        released, kept = pool.where(rel), pool.where(~rel)

        def done(ts: Column) -> Column:
            if final:
                return F.lit(True)
            if wm is None:
                return F.lit(False)
            return ts + F.lit(within_ms - 1) <= F.lit(wm)

        starts = repeated_within_starts(released, ["uid"], "ts_ms", "log_id", F.lit(True), min_count, within_ms)
        emitted = starts.where(done(F.col("start_ts_ms")))
        context = released.where(~done(F.col("ts_ms"))).withColumn("is_ctx", F.lit(True))
        return emitted, context.unionByName(kept)

    return Pattern("uid string, log_id bigint, ts_ms bigint, money double", state, output, step)


def tick_window_pattern(size_ms: int = 4_000) -> Pattern:
    """Per-probe tumbling-window counts, emitted once the watermark closes a window."""
    state = "probe string, window_start_ms bigint, ticks bigint, first_ms bigint, last_ms bigint"
    output = "probe string, window_start_ms bigint, window_end_ms bigint, ticks bigint, first_ms bigint, last_ms bigint"

    def step(st, on_time, wm, final):
        fresh = on_time.groupBy("probe", window_start_ms(F.col("event_ms"), size_ms).alias("window_start_ms")).agg(
            F.count(F.lit(1)).alias("ticks"), F.min("event_ms").alias("first_ms"), F.max("event_ms").alias("last_ms")
        )
        merged = st.unionByName(fresh).groupBy("probe", "window_start_ms").agg(
            F.sum("ticks").cast("long").alias("ticks"), F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms")
        ).persist()
        closed = F.lit(True) if final else (
            F.lit(False) if wm is None else F.col("window_start_ms") + F.lit(size_ms - 1) <= F.lit(wm)
        )
        emitted = merged.where(closed).select(
            "probe", "window_start_ms", (F.col("window_start_ms") + F.lit(size_ms)).alias("window_end_ms"),
            "ticks", "first_ms", "last_ms",
        )
        return emitted, merged.where(~closed), [merged]

    return Pattern("probe string, event_ms bigint", state, output, step)


def sliding_window_pattern(size_ms: int = 5_000, slide_ms: int = 2_000) -> Pattern:
    """A user's actions per sliding window, appended once the watermark closes the window.

    Lateness is judged for each window: a row joins those that were open when it arrived.
    """
    state = "user_id bigint, window_start_ms bigint, arrived_at timestamp, seq bigint, action string"
    output = "user_id bigint, window_start_ms bigint, window_end_ms bigint, n bigint, actions array<string>"
    last_ms = F.col("window_start_ms") + F.lit(size_ms - 1)

    def step(st, on_time, wm, final):
        starts = sliding_starts_ms(F.col("ts_ms"), size_ms, slide_ms)
        fresh = on_time.where(F.col("user_id").isNotNull()).select("*", F.explode(starts).alias("window_start_ms"))
        fresh = fresh.where(F.coalesce(last_ms > F.col("watermark_ms"), F.lit(True)))
        pool = st.unionByName(fresh.select(*st.columns))
        closed = F.lit(True) if final else F.lit(False) if wm is None else last_ms <= F.lit(wm)
        windows = pool.where(closed).groupBy("user_id", "window_start_ms").agg(
            F.count("*").alias("n"), ordered_values(["arrived_at", "seq"], "action").alias("actions")
        )
        emitted = windows.select("user_id", "window_start_ms", (last_ms + 1).alias("window_end_ms"), "n", "actions")
        return emitted, pool.where(~closed)

    return Pattern("user_id bigint, seq bigint, action string, ts_ms bigint, arrived_at timestamp", state, output, step)


# ---------------------------------------------------------------- driver

class Progress(NamedTuple):
    """Where a job stands after a batch.

    ``version``: the last batch that took held rows further and wrote state;
    ``held_from``: the first batch with rows still held; ``newest``: the
    greatest arrival seen and ``cut``: arrivals before it have been taken (both
    in microseconds, neither known while all rows are held to the end); ``max_ts``: the greatest event time among those taken.
    """

    version: int = -1
    held_from: int = 0
    newest: int | None = None
    cut: int | None = None
    max_ts: int | None = None


PROGRESS_SCHEMA = "version bigint, held_from bigint, newest bigint, cut bigint, max_ts bigint"


class EventTimeJob:
    """Runs a ``Pattern`` over a stream with the arrival-order watermark.

    ``arrival``: columns giving arrival order, the arrival time first; ``ts``:
    event time (ms); ``delay_ms`` None: no lateness, rows are taken as they
    arrive (the pattern orders them by arrival);
    ``late_value``: the value compared with a row's watermark (the event time,
    or the last millisecond of the row's window); ``keep``: columns of the
    late output; ``split_by``: an output column whose values go to separate
    output folders (such as matches and timeouts); ``hold_ms``: by how much
    files may land out of arrival order. None: by any amount, so all rows are
    held to the end of the input; a continuous run then expects files in order.
    Rows without an arrival time count as the first of those taken with them.
    """

    def __init__(self, run_dir: str, pattern: Pattern, arrival: Sequence[str], ts: str | None, delay_ms: int | None,
                 late_value: Column | None = None, keep: Sequence[str] = (), split_by: str | None = None,
                 prepare: Callable[[DataFrame, int], DataFrame] | None = None, hold_ms: int | None = None):
        self.root = run_dir
        self.pattern = pattern
        self.arrival = list(arrival)
        self.ts = ts
        self.delay = delay_ms
        self.late_value = late_value if late_value is not None or ts is None else F.col(ts)
        self.keep = list(keep)
        self.split_by = split_by
        self.prepare = prepare
        self.hold_ms = hold_ms
        self._written: list[tuple[str, int]] = []

    def _progress(self, spark: SparkSession, batch_id: int) -> Progress:
        """Only before the first batch is there none to read."""
        if batch_id < 0:
            return Progress()
        return Progress(*spark.read.schema(PROGRESS_SCHEMA).parquet(f"{self.root}/meta/batch_id={batch_id}").first())

    def _state(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The state after a batch. A lost folder is an error, not an empty state."""
        if batch_id < 0:
            return spark.createDataFrame([], self.pattern.state_schema)
        return spark.read.schema(self.pattern.state_schema).parquet(f"{self.root}/state/batch_id={batch_id}")

    def _held(self, spark: SparkSession, first: int, last: int) -> DataFrame:
        """The rows of some batches as they came, with their ``batch_id``."""
        folders = [f"{self.root}/held/batch_id={b}" for b in range(first, last + 1)]
        return spark.read.option("basePath", f"{self.root}/held").parquet(*folders)

    def _prune(self, spark: SparkSession, batch_id: int, before: Progress) -> None:
        """Drop the folders this job wrote itself that no retry can need.

        Batch ``batch_id`` has been written, so the batch before it is
        committed, and a retry starts from its progress, ``before``.
        """
        self._written += [("held", batch_id), ("state", batch_id), ("meta", batch_id)]
        needed = {"held": before.held_from, "state": before.version, "meta": batch_id - 1}
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        for kind, b in self._written:
            if b < needed[kind]:
                path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{kind}/batch_id={b}")
                path.getFileSystem(conf).delete(path, True)
        self._written = [(kind, b) for kind, b in self._written if b >= needed[kind]]

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Hold a batch's rows, then take further those that no earlier arrival can precede."""
        spark = batch.sparkSession
        before = self._progress(spark, batch_id - 1)
        if self.prepare is not None:
            batch = batch.persist()
        try:
            rows = self.prepare(batch, batch_id) if self.prepare is not None else batch
            rows.write.mode("overwrite").parquet(f"{self.root}/held/batch_id={batch_id}")
        finally:
            if self.prepare is not None:
                batch.unpersist()
        at = F.unix_micros(self.arrival[0])
        oldest = newest = None
        if self.hold_ms is not None or before.cut is not None:
            # Until there is a cut, batches may have been held without a look at their arrivals.
            first = before.held_from if before.cut is None else batch_id
            oldest, newest = self._held(spark, first, batch_id).agg(F.min(at), F.max(at)).first()
        if oldest is not None and before.cut is not None and oldest < before.cut:
            behind = self._held(spark, batch_id, batch_id).where(at < before.cut).drop("batch_id")
            missed = (F.lit(before.cut) - at) / 1000
            behind.withColumns({"behind_ms": missed, "reason": F.lit("arrived_behind")}).write.mode("overwrite").parquet(
                f"{self.root}/behind/batch_id={batch_id}"
            )
        after = before._replace(newest=max((v for v in (before.newest, newest) if v is not None), default=None))
        if self.hold_ms is not None and after.newest is not None:
            cut = after.newest - self.hold_ms * 1000
            if before.cut is None or cut > before.cut:
                held = self._held(spark, before.held_from, batch_id)
                due = (at < cut) if before.cut is None else (at >= before.cut) & (at < cut)
                taken = held.where(F.coalesce(due, F.col("batch_id") > before.version)).drop("batch_id")
                max_ts = self._take(spark, taken, before, batch_id, False)
                still = held.where(at >= cut).agg(F.min("batch_id")).first()[0]
                after = Progress(batch_id, batch_id + 1 if still is None else still, after.newest, cut, max_ts)
        spark.createDataFrame([after], PROGRESS_SCHEMA).write.mode("overwrite").parquet(f"{self.root}/meta/batch_id={batch_id}")
        self._prune(spark, batch_id, before)

    def _take(self, spark: SparkSession, rows: DataFrame, before: Progress, batch_id: int, final: bool) -> int | None:
        """Run the pattern over the next rows in arrival order and write what it decides.

        Returns the greatest event time so far, for the next batch. ``final`` decides everything and keeps no state.
        """
        kept: list[DataFrame] = []
        max_ts, watermark = before.max_ts, None
        try:
            if self.delay is not None:
                scanned = ordered_scan(rows, [], self.arrival, prior={"_before": ("max", self.ts)})
                known = F.greatest(F.col("_before"), F.lit(before.max_ts).cast("long"))
                marked = scanned.withColumn("watermark_ms", known - F.lit(self.delay)).drop("_before")
                marked = marked.withColumn("_late", F.coalesce(self.late_value <= F.col("watermark_ms"), F.lit(False))).persist()
                kept.append(marked)
                marked.where("_late").select(*self.keep, "watermark_ms").write.mode("overwrite").parquet(
                    f"{self.root}/late/batch_id={batch_id}/ended={int(final)}"
                )
                if not final:
                    latest = marked.agg(F.max(self.ts)).first()[0]
                    max_ts = max((v for v in (before.max_ts, latest) if v is not None), default=None)
                    watermark = None if max_ts is None else max_ts - self.delay
                rows = marked.where(~F.col("_late"))
            emitted, state, *shared = self.pattern.step(self._state(spark, before.version), rows, watermark, final)
            kept += shared[0] if shared else []
            writer = emitted.write.mode("overwrite")
            if self.split_by:
                writer = writer.partitionBy(self.split_by)
            writer.parquet(f"{self.root}/final/upto={batch_id}" if final else f"{self.root}/out/batch_id={batch_id}")
            if not final:
                state.write.mode("overwrite").parquet(f"{self.root}/state/batch_id={batch_id}")
        finally:
            for df in kept:
                df.unpersist()
        return max_ts

    def last_batch(self, spark: SparkSession) -> int | None:
        done = read_output(spark, f"{self.root}/meta", f"{PROGRESS_SCHEMA}, batch_id bigint")
        return done.agg(F.max("batch_id")).first()[0]

    def flush(self, spark: SparkSession) -> None:
        """Declare the end of input: take all rows still held and decide everything.

        State and held rows stay as they are, so a later run goes on from them when more files have come.
        """
        last = self.last_batch(spark)
        if last is None:
            return
        now = self._progress(spark, last)
        at = F.unix_micros(self.arrival[0])
        held = self._held(spark, min(now.held_from, last), last)
        if now.cut is not None:
            held = held.where(F.coalesce(at >= now.cut, F.col("batch_id") > now.version))
        self._take(spark, held.drop("batch_id"), now, last, True)

    def run(self, events: DataFrame, trigger: str | None = None, end_of_input: bool = True) -> DataFrame | RunningJob:
        """The results, or, when a trigger is given, the running job."""
        spark = events.sparkSession
        if trigger is not None and self.hold_ms is None:
            self.hold_ms = 0
        query = start(events.writeStream.foreachBatch(self.process), f"{self.root}/checkpoint", trigger)
        if trigger is not None:
            return RunningJob(query, lambda: self.results(spark, False))
        if end_of_input:
            self.flush(spark)
        return self.results(spark, end_of_input)

    def results(self, spark: SparkSession, ended: bool = True) -> DataFrame:
        """What has been decided; ``ended``: with what the end of input decided. Lost output is an error."""
        cols = [f.split()[0] for f in self.pattern.output_schema.split(",")]
        out = spark.createDataFrame([], self.pattern.output_schema)
        last = self.last_batch(spark)
        if last is None:
            return out
        version = self._progress(spark, last).version
        if version >= 0:
            decided = spark.read.schema(f"{self.pattern.output_schema}, batch_id bigint").parquet(f"{self.root}/out")
            out = decided.where(F.col("batch_id") <= version).select(*cols)
        if ended:
            # What an earlier end of input decided no longer holds once more batches have come.
            final = spark.read.schema(self.pattern.output_schema).parquet(f"{self.root}/final/upto={last}")
            out = final.select(*cols) if version < 0 else out.unionByName(final.select(*cols))
        return out

    def rows_behind(self, spark: SparkSession, schema: str) -> DataFrame:
        """The rows that landed too far out of order to take part, with how far (``behind_ms``) and a ``reason``.

        ``hold_ms`` allows for such files.
        """
        return read_output(spark, f"{self.root}/behind", f"{schema}, behind_ms double, reason string")

    def late_rows(self, spark: SparkSession, schema: str) -> DataFrame:
        """The rows that came too late, each with the watermark that it missed."""
        late = read_output(spark, f"{self.root}/late", f"{schema}, watermark_ms bigint, batch_id bigint, ended int")
        current = (F.col("ended") == 0) | (F.col("batch_id") == F.lit(self.last_batch(spark)))
        return late.where(current).drop("batch_id", "ended")
