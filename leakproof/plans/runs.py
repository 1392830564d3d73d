"""Jobs over the run event log (``run_events``): one row per event, ordered
by ``seq``.  The audit writes its violation table and the run durations; the
admission job appends accepted candidates to a new copy of the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakproof.operators import runlog as RL
from leakproof.workspace import fresh_path, materialize, read_table


def load_run_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_events")


def run_event_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field-contract violations of every run event."""
    return RL.event_rules(load_run_events(spark, data_dir))


def run_lifecycle_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order violations of every run."""
    return RL.lifecycle_rules(load_run_events(spark, data_dir))


def run_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each end and review event paired with its run's only start."""
    return RL.durations(load_run_events(spark, data_dir))


def run_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """All violations of the run log; the durations are written beside them."""
    events = load_run_events(spark, data_dir)
    violations = materialize(RL.log_violations(events))
    base = fresh_path(spark, "run_log_audit")
    violations.write.parquet(base + "/violations")
    RL.durations(events).write.parquet(base + "/durations")
    return violations


def default_batch_start(events: DataFrame) -> int:
    """The start of the last tenth of the seq range."""
    lo, hi = events.agg(F.min("seq"), F.max("seq")).first()
    return int(hi - (hi - lo) // 10) if hi is not None else 0


def run_event_admission(spark: SparkSession, data_dir: str,
                        batch_start: int | None = None) -> DataFrame:
    """Admit candidates from ``batch_start`` on (default: the last tenth of the
    seq range); the log with the accepted ones appended is written anew."""
    events = load_run_events(spark, data_dir)
    if batch_start is None:
        batch_start = default_batch_start(events)
    verdict = materialize(RL.admission(events, batch_start))
    accepted = events.join(verdict.where("accepted").select("seq"), "seq", "left_semi")
    events.where(F.col("seq") < batch_start).unionByName(accepted).write.parquet(
        fresh_path(spark, "run_events_admitted"))
    return verdict


def worker_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the runs of each worker model end, per task type.

    Only runs with a start and no order violation count; the model and task are
    those of the start.  Runs without a valid time are left out of the median only.
    """
    events = load_run_events(spark, data_dir)
    kind = F.col("event_type")
    runs = events.groupBy("agent_run_id").agg(
        F.min_by(F.when(kind == "started", F.struct("requested_model", "task_type")),
                 F.when(kind == "started", F.col("seq"))).alias("start"),
        F.max(F.when(kind.isin(*RL.TERMINAL), kind)).alias("end"),
        F.max(F.when(kind == "reviewed", F.coalesce("supervisor_decision", F.lit("")))).alias("review"))
    broken = RL.lifecycle_rules(events).select("agent_run_id").distinct()
    times = RL.durations(events).where(kind.isin(*RL.TERMINAL)).select("agent_run_id", "duration_seconds")
    sound = runs.where("start is not null").join(broken, "agent_run_id", "left_anti").join(times, "agent_run_id", "left")
    ended = lambda end: F.count_if(F.col("end") == end)
    return sound.groupBy("start.requested_model", "start.task_type").agg(
        F.count(F.lit(1)).alias("n_runs"), *(ended(end).alias(f"n_{end}") for end in RL.TERMINAL),
        F.count_if(F.col("end").isNull()).alias("n_open"),
        F.count_if(F.col("end").isNotNull() & F.col("review").isNull()).alias("n_unreviewed"),
        F.count_if(F.col("review") == "accept").alias("n_accepted"),
        F.percentile("duration_seconds", 0.5).alias("median_seconds"))
