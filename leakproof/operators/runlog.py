"""Rules of the run event log: field contract, run lifecycle, durations and
batch admission.

A run (``agent_run_id``) is normally started, ends once (completed, failed or
interrupted) and may be reviewed once; corrections may come at any point.
Order rules ask whether an event of some kind happened *before* a given
event, which is the same as comparing with the smallest seq of that kind in
the run.  The checks therefore use per-run aggregates joined back to the
events, not windows: aggregation is combined before the shuffle, so a run
with very many events never has to be sorted inside one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leakproof.operators.eventlog import TIMESTAMP

SCHEMA_VERSION = "1.0"
# Allowed values of the enumerated run-event fields.
EVENT_TYPES = ["started", "completed", "failed", "interrupted", "correction", "reviewed"]
STATUSES = ["started", "completed", "failed", "interrupted", "corrected", "reviewed"]
REASONING_LEVELS = ["not_applicable", "none", "minimal", "low", "medium", "high", "xhigh", "max"]
DECISIONS = ["accept", "reject", "change", "continue", "stop", "freeze", "pending"]
TERMINAL = ["completed", "failed", "interrupted"]
NO_DECISION_TYPES = ["started", "completed", "failed", "interrupted"]
REQUIRED_TEXT = ["parent_task", "agent_name", "requested_model", "task_type", "scope_summary"]

RUN_ID = r"^[A-Za-z0-9][A-Za-z0-9._-]*\z"
# ISO 8601 date-time with seconds and a zone: 'Z' or a +hh:mm / -hh:mm offset.
ISO_ZONED = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?"
             r"(Z|[+-][0-9]{2}:[0-9]{2})\z")
DRIVE_PATH = r"^[A-Za-z]:"

_OUT = ["seq", "event_id", "rule"]


def _ok(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def zoned_time(text: Column) -> Column:
    """The instant of an ISO 8601 zoned date-time, or null if not one."""
    return F.when(text.rlike(ISO_ZONED), F.try_to_timestamp(text))


def utc_time(text: Column) -> Column:
    """The instant of a 'YYYY-MM-DDTHH:MM:SS[.ffffff]Z' text, or null."""
    return F.when(text.rlike(TIMESTAMP), F.try_to_timestamp(text))


def event_rules(events: DataFrame) -> DataFrame:
    """Field-contract violations, one row per ``(seq, rule)``."""
    ev = F.col("event_type")
    decision = F.col("supervisor_decision")
    rules = [
        ("version", ~_ok(F.col("schema_version") == SCHEMA_VERSION)),
        ("id", ~_ok(F.col("event_id").rlike(RUN_ID)) | ~_ok(F.col("agent_run_id").rlike(RUN_ID))),
        ("timestamp", zoned_time(F.col("timestamp_utc")).isNull()),
        ("enum", ~_ok(ev.isin(*EVENT_TYPES)) | ~_ok(F.col("status").isin(*STATUSES))
         | ~_ok(F.col("requested_reasoning").isin(*REASONING_LEVELS))
         | (decision.isNotNull() & ~_ok(decision.isin(*DECISIONS)))),
        ("blank", _ok(F.exists(F.array(*[F.col(c) for c in REQUIRED_TEXT]),
                               lambda v: v.isNull() | (F.length(v) == 0)))),
        ("decision", decision.isNotNull() & _ok(ev.isin(*NO_DECISION_TYPES))),
        ("path", _ok(F.exists(F.coalesce(F.col("files_changed"), F.array().cast("array<string>")),
                              lambda p: p.startswith("/") | p.startswith("\\")
                              | p.rlike(DRIVE_PATH)))),
        ("duration", _ok(F.col("duration_seconds") < 0)),
    ]
    arr = F.array(*[F.when(_ok(c), F.lit(n)) for n, c in rules])
    return events.select("seq", "event_id",
                         F.explode(F.filter(arr, lambda r: r.isNotNull())).alias("rule"))


def _kind(ev: Column) -> Column:
    return (F.when(ev == "started", F.lit("start"))
            .when(ev.isin(*TERMINAL), F.lit("end"))
            .when(ev == "reviewed", F.lit("review")))


def first_seqs(events: DataFrame, prefix: str = "first") -> DataFrame:
    """Per run: the smallest seq of a start, of an end and of a review."""
    kind = _kind(F.col("event_type"))
    return events.groupBy("agent_run_id").agg(
        F.min(F.when(kind == "start", F.col("seq"))).alias(f"{prefix}_start"),
        F.min(F.when(kind == "end", F.col("seq"))).alias(f"{prefix}_end"),
        F.min(F.when(kind == "review", F.col("seq"))).alias(f"{prefix}_review"),
    )


def lifecycle_rules(events: DataFrame) -> DataFrame:
    """Order violations per run: ``(agent_run_id, seq, event_id, rule)``."""
    runs = first_seqs(events)
    seq = F.col("seq")
    kind = _kind(F.col("event_type"))

    def before(c: str) -> Column:
        return _ok(F.col(c) < seq)

    rules = [
        ("second_start", (kind == "start") & before("first_start")),
        ("no_start", kind.isin("end", "review") & ~before("first_start")),
        ("second_terminal", (kind == "end") & before("first_end")),
        ("review_before_end", (kind == "review") & ~before("first_end")),
        ("second_review", (kind == "review") & before("first_review")),
    ]
    arr = F.array(*[F.when(_ok(c), F.lit(n)) for n, c in rules])
    return events.where(kind.isNotNull()).join(runs, "agent_run_id").select(
        "agent_run_id", "seq", "event_id",
        F.explode(F.filter(arr, lambda r: r.isNotNull())).alias("rule"))


def repeated_ids(events: DataFrame) -> DataFrame:
    """Events whose event_id already occurred at a smaller seq anywhere."""
    first = events.groupBy("event_id").agg(F.min("seq").alias("_first"))
    return events.join(first, "event_id").where(F.col("seq") > F.col("_first")).select(
        "seq", "event_id", F.lit("duplicate_event_id").alias("rule"))


def log_violations(events: DataFrame) -> DataFrame:
    """Contract, lifecycle and repeated-id violations: ``(seq, event_id, rule)``."""
    return (event_rules(events).select(_OUT)
            .unionByName(lifecycle_rules(events).select(_OUT))
            .unionByName(repeated_ids(events).select(_OUT)))


def durations(events: DataFrame) -> DataFrame:
    """End and review events paired with their run's only start.

    Only events with a valid UTC time take part; a run with no start or
    several starts gives no rows.  duration_seconds = max(0, end - start),
    in seconds with microsecond precision.
    """
    timed = events.withColumn("_t", utc_time(F.col("timestamp_utc"))).where(
        F.col("_t").isNotNull())
    kind = _kind(F.col("event_type"))
    starts = timed.where(kind == "start").groupBy("agent_run_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by(F.struct(
            F.col("agent_name").alias("agent_name"), F.col("task_type").alias("task_type"),
            F.col("parent_task").alias("parent_task"), F.col("_t").alias("start_time")),
            "seq").alias("s"),
    ).where(F.col("_n") == 1).select("agent_run_id", "s.*")
    ends = timed.where(kind.isin("end", "review")).select(
        "agent_run_id", "seq", "event_type", F.col("_t").alias("end_time"))
    micros = F.unix_micros("end_time") - F.unix_micros("start_time")
    return ends.join(starts, "agent_run_id").select(
        "agent_run_id", "seq", "agent_name", "task_type", "parent_task", "event_type",
        "start_time", "end_time",
        (F.greatest(micros, F.lit(0)).cast("double") / 1e6).alias("duration_seconds"))


def admission(events: DataFrame, batch_start: int) -> DataFrame:
    """Verdict per candidate (``seq >= batch_start``), taken in seq order.

    A candidate is accepted if it passes the field contract, its event_id is
    used by no history row and no earlier candidate, and the run's lifecycle
    over history plus the accepted earlier candidates plus itself is valid at
    its seq.  Rejected candidates do not count for later ones.  Because
    acceptance only ever depends on whether a kind of event happened before,
    the accepted start, end and review of a run are each the first eligible
    candidate of that kind, found with three small per-run aggregations.
    """
    seq = F.col("seq")
    is_cand = seq >= batch_start
    bad_contract = event_rules(events.where(is_cand)).select("seq").distinct() \
        .withColumn("_bad_contract", F.lit(True))
    first_use = events.groupBy("event_id").agg(F.min("seq").alias("_first_use"))
    cand = (events.where(is_cand)
            .join(bad_contract, "seq", "left")
            .join(first_use, "event_id", "left")
            .withColumn("_contract", F.col("_bad_contract").isNull())
            .withColumn("_unique", _ok(F.col("_first_use") >= seq) | F.col("event_id").isNull())
            .withColumn("_kind", _kind(F.col("event_type"))))
    eligible = F.col("_contract") & F.col("_unique")
    hist = first_seqs(events.where(~is_cand), prefix="hist")
    cand = cand.join(hist, "agent_run_id", "left")
    h_start, h_end, h_review = (F.col("hist_start").isNotNull(), F.col("hist_end").isNotNull(),
                                F.col("hist_review").isNotNull())

    def first_of(df: DataFrame, cond: Column, name: str) -> DataFrame:
        return df.where(eligible & cond).groupBy("agent_run_id").agg(F.min("seq").alias(name))

    cand = cand.join(first_of(cand, (F.col("_kind") == "start") & ~h_start, "acc_start"),
                     "agent_run_id", "left")
    started = h_start | _ok(F.col("acc_start") < seq)
    cand = cand.join(first_of(cand, (F.col("_kind") == "end") & started & ~h_end, "acc_end"),
                     "agent_run_id", "left")
    ended = h_end | _ok(F.col("acc_end") < seq)
    cand = cand.join(first_of(cand, (F.col("_kind") == "review") & started & ended & ~h_review,
                              "acc_review"), "agent_run_id", "left")
    kind = F.col("_kind")
    lifecycle_ok = (
        F.when(kind == "start", _ok(F.col("acc_start") == seq))
        .when(kind == "end", _ok(F.col("acc_end") == seq))
        .when(kind == "review", _ok(F.col("acc_review") == seq))
        .otherwise(F.lit(True)))
    reason = (F.when(~F.col("_contract"), F.lit("contract"))
              .when(~F.col("_unique"), F.lit("duplicate_id"))
              .when(~lifecycle_ok, F.lit("lifecycle")))
    return cand.select("seq", "event_id", "agent_run_id", reason.alias("reason")).select(
        "seq", "event_id", "agent_run_id", F.col("reason").isNull().alias("accepted"), "reason")
