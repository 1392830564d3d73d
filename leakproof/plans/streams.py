"""Streaming versions of three log and score jobs.

Each job reads its table as a stream of Parquet files, processes everything
available in micro-batches and returns the result table read back from its
sink.  ``checkpoint`` and ``sink`` may be given to continue an earlier run
(after a stop, the checkpoint resumes from the last committed batch without
losing or repeating rows); by default both are fresh folders under the
session's checkpoint root.  ``source`` defaults to the table in ``data_dir``
and may be a folder of Parquet files that grows between runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from leakproof.operators import eventlog as EL
from leakproof.operators import metrics as M
from leakproof.operators import runlog as RL
from leakproof.spec import DEFAULT_THRESHOLD
from leakproof.streaming.runner import run_available, stream_source, write_batch
from leakproof.workspace import fresh_path, read_table


def _paths(spark: SparkSession, job: str, checkpoint: str | None, sink: str | None):
    base = None if checkpoint and sink else fresh_path(spark, job)
    return checkpoint or f"{base}/checkpoint", sink or f"{base}/sink"


def _source(spark: SparkSession, data_dir: str, table: str, source: str | None) -> str:
    return source or f"{data_dir.rstrip('/')}/{table}.parquet"


# --- running confusion counts --------------------------------------------------

def stream_scored_counts(spark: SparkSession, data_dir: str, source: str | None = None,
                         checkpoint: str | None = None, sink: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Running tn, fp, fn, tp and dropped rows per scored set at 0.5.

    Exact repeated rows count once even across batches: the stream is
    deduplicated on all columns before counting (the set of rows seen is
    operator state).  Each batch writes the sets it changed; the result is
    the latest row of each set.
    """
    schema = read_table(spark, data_dir, "scored_rows").schema
    stream = stream_source(spark, _source(spark, data_dir, "scored_rows", source), schema,
                           max_files_per_trigger)
    counts = M.confusion_counts(stream.dropDuplicates(), M.SET_KEYS, DEFAULT_THRESHOLD,
                                with_dropped=True)
    checkpoint, sink = _paths(spark, "stream_scored_counts", checkpoint, sink)
    run_available(counts, checkpoint, lambda df, bid: write_batch(df, sink, bid),
                  output_mode="update")
    keys = list(M.SET_KEYS)
    cols = ["tn", "fp", "fn", "tp", "n_dropped"]
    latest = spark.read.parquet(sink).groupBy(*keys).agg(
        F.max_by(F.struct(*cols), "batch_id").alias("c"))
    return latest.select(*keys, *[F.col(f"c.{c}").alias(c) for c in cols])


# --- run durations ---------------------------------------------------------------

_DURATION_COLS = ["agent_run_id", "seq", "agent_name", "task_type", "parent_task", "event_type",
                  "start_time", "end_time", "duration_seconds"]
_PAIR_SCHEMA = ("agent_run_id string, seq long, agent_name string, task_type string, "
                "parent_task string, event_type string, start_time timestamp, "
                "end_time timestamp, duration_seconds double, dead boolean")
# Per run: number of starts seen, the start's fields, and the ends still
# waiting for a start.
_STATE_SCHEMA = ("n_starts long, agent_name string, task_type string, parent_task string, "
                 "start_time timestamp, waiting_seq array<long>, waiting_type array<string>, "
                 "waiting_time array<timestamp>")


def _pair_run(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Pair one run's ends with its start as events arrive.

    Ends that arrive before the start wait in state.  Once the only start is
    known, each end is emitted as it arrives.  A second start marks the run
    dead for good: one ``dead`` row retracts everything emitted for it.
    """
    run_id = key[0]
    if state.exists:
        (n_starts, name, task, parent, start, w_seq, w_type, w_time) = state.get
        w_seq, w_type, w_time = list(w_seq or []), list(w_type or []), list(w_time or [])
    else:
        n_starts, name, task, parent, start, w_seq, w_type, w_time = 0, None, None, None, None, [], [], []
    out: list[dict] = []

    def emit(seq, etype, end):
        s, e = pd.Timestamp(start), pd.Timestamp(end)
        micros = (e - s) // pd.Timedelta(microseconds=1)
        out.append({"agent_run_id": run_id, "seq": int(seq), "agent_name": name,
                    "task_type": task, "parent_task": parent, "event_type": etype,
                    "start_time": s, "end_time": e,
                    "duration_seconds": max(0, micros) / 1e6, "dead": False})

    for pdf in batches:
        for row in pdf.sort_values("seq").itertuples(index=False):
            if n_starts >= 2:
                break
            if row.kind == "start":
                n_starts += 1
                if n_starts == 1:
                    name, task, parent, start = row.agent_name, row.task_type, row.parent_task, row.t
                    for s, et, t in zip(w_seq, w_type, w_time):
                        emit(s, et, t)
                    w_seq, w_type, w_time = [], [], []
                else:
                    out.append({"agent_run_id": run_id, "dead": True})
            elif n_starts == 1:
                emit(row.seq, row.event_type, row.t)
            else:
                w_seq.append(int(row.seq))
                w_type.append(row.event_type)
                w_time.append(row.t)
    if n_starts >= 2:
        w_seq, w_type, w_time = [], [], []
    state.update((n_starts, name, task, parent, start, w_seq, w_type, w_time))
    frame = pd.DataFrame(out, columns=[c.split(" ")[0] for c in _PAIR_SCHEMA.split(", ")])
    yield frame.astype({"seq": "Int64", "dead": "bool"})


def stream_run_durations(spark: SparkSession, data_dir: str, source: str | None = None,
                         checkpoint: str | None = None, sink: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Run durations kept up to date as run events stream in.

    Events with a valid UTC time are grouped by run into operator state; the
    sink is append-only, and the result is every emitted pair of a run that
    was never marked dead (it saw a second start).
    """
    schema = read_table(spark, data_dir, "run_events").schema
    stream = stream_source(spark, _source(spark, data_dir, "run_events", source), schema,
                           max_files_per_trigger)
    kind = (F.when(F.col("event_type") == "started", F.lit("start"))
            .when(F.col("event_type").isin(*RL.TERMINAL, "reviewed"), F.lit("end")))
    events = stream.select(
        "agent_run_id", "seq", "agent_name", "task_type", "parent_task", "event_type",
        kind.alias("kind"), RL.utc_time(F.col("timestamp_utc")).alias("t"),
    ).where(F.col("kind").isNotNull() & F.col("t").isNotNull())
    pairs = events.groupBy("agent_run_id").applyInPandasWithState(
        _pair_run, _PAIR_SCHEMA, _STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    checkpoint, sink = _paths(spark, "stream_run_durations", checkpoint, sink)
    run_available(pairs, checkpoint, lambda df, bid: write_batch(df, sink, bid))
    emitted = spark.read.parquet(sink)
    dead = emitted.where("dead").select("agent_run_id").distinct()
    return emitted.where(~F.col("dead")).join(dead, "agent_run_id", "left_anti").select(
        *_DURATION_COLS)


# --- experiment log audit --------------------------------------------------------

_AUDIT_COLS = ["log_id", "seq", "event_id", "rule"]


def _audit_batch(spark: SparkSession, lines_sink: str, sink: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        new = batch.select("log_id", "seq", "line").persist()
        try:
            write_batch(new, lines_sink, batch_id)
            touched = new.select("log_id").distinct()
            stored = spark.read.parquet(lines_sink)
            history = stored.where(F.col("batch_id") < batch_id).join(
                touched, "log_id", "left_semi").select("log_id", "seq", "line")
            violations = EL.audit(history.unionByName(new)).join(
                new.select("log_id", "seq"), ["log_id", "seq"], "left_semi")
            write_batch(violations.select(_AUDIT_COLS), sink, batch_id)
        finally:
            new.unpersist()
    return handle


def stream_experiment_log_audit(spark: SparkSession, data_dir: str, source: str | None = None,
                                checkpoint: str | None = None, sink: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Violations of experiment log lines, emitted as the lines arrive.

    Every rule depends only on earlier lines of the same log, so each batch
    audits its new lines together with the stored lines of the logs it
    touches, and keeps only violations at the new lines; they are final.
    The stored lines are the per-log state, kept beside the sink.
    """
    schema = read_table(spark, data_dir, "experiment_log").schema
    stream = stream_source(spark, _source(spark, data_dir, "experiment_log", source), schema,
                           max_files_per_trigger)
    checkpoint, sink = _paths(spark, "stream_experiment_log_audit", checkpoint, sink)
    lines_sink = sink.rstrip("/") + "_lines"
    run_available(stream, checkpoint, _audit_batch(spark, lines_sink, sink))
    try:
        out = spark.read.parquet(sink)
    except AnalysisException:
        # No batch ran: the source held no lines.
        return spark.createDataFrame([], "log_id string, seq bigint, event_id string, rule string")
    return out.select(_AUDIT_COLS)
