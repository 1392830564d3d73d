"""Run-log jobs against SQL statements, and admission against a brute force."""

from __future__ import annotations

import pytest

from leakproof.operators import runlog as RL
from leakproof.plans import run_sql, runs
from tests.conftest import assert_same_rows, duck

CASES = [
    ("run_event_check", run_sql.RUN_EVENT_CHECK_SQL, ["seq", "rule"]),
    ("run_lifecycle_check", run_sql.RUN_LIFECYCLE_CHECK_SQL, ["seq", "rule"]),
    ("run_durations", run_sql.RUN_DURATIONS_SQL, ["seq"]),
    ("run_log_audit", run_sql.RUN_LOG_AUDIT_SQL, ["seq", "rule"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name, sql, key):
    data_dir = request.getfixturevalue(folder)
    got = getattr(runs, name)(spark, data_dir)
    if name == "run_durations":
        got = got.drop("start_time", "end_time")
        sql = f"SELECT * EXCLUDE (start_time, end_time) FROM ({sql})"
    assert_same_rows(got, duck(data_dir), sql, key)


def _kind(event_type):
    if event_type == "started":
        return "start"
    if event_type in RL.TERMINAL:
        return "end"
    if event_type == "reviewed":
        return "review"
    return None


def _lifecycle_ok(earlier: list[str], kind: str | None) -> bool:
    starts, ends, reviews = (earlier.count(k) for k in ("start", "end", "review"))
    if kind == "start":
        return starts == 0
    if kind == "end":
        return starts > 0 and ends == 0
    if kind == "review":
        return starts > 0 and ends > 0 and reviews == 0
    return True


def brute_admission(rows: list[dict], contract_bad: set[int], batch_start: int) -> dict[int, str | None]:
    """Candidates one at a time, in seq order, as an append would take them."""
    rows = sorted(rows, key=lambda r: r["seq"])
    kept: dict[str, list[str]] = {}
    ids = set()
    for r in rows:
        if r["seq"] < batch_start:
            kept.setdefault(r["agent_run_id"], []).append(_kind(r["event_type"]))
            ids.add(r["event_id"])
    verdict = {}
    for r in rows:
        if r["seq"] < batch_start:
            continue
        kind = _kind(r["event_type"])
        if r["seq"] in contract_bad:
            reason = "contract"
        elif r["event_id"] in ids:
            reason = "duplicate_id"
        elif not _lifecycle_ok(kept.get(r["agent_run_id"], []), kind):
            reason = "lifecycle"
        else:
            reason = None
            kept.setdefault(r["agent_run_id"], []).append(kind)
        ids.add(r["event_id"])
        verdict[r["seq"]] = reason
    return verdict


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("share", [0.5, 0.9])
def test_admission_matches_one_at_a_time(spark, request, folder, share):
    data_dir = request.getfixturevalue(folder)
    events = runs.load_run_events(spark, data_dir)
    lo, hi = events.agg({"seq": "min"}).first()[0], events.agg({"seq": "max"}).first()[0]
    batch_start = int(lo + (hi - lo) * share)
    got = {r["seq"]: (r["accepted"], r["reason"])
           for r in RL.admission(events, batch_start).collect()}
    rows = [r.asDict() for r in events.select(
        "seq", "event_id", "agent_run_id", "event_type").collect()]
    contract_bad = {r["seq"] for r in RL.event_rules(events).select("seq").collect()}
    want = brute_admission(rows, contract_bad, batch_start)
    assert got == {s: (reason is None, reason) for s, reason in want.items()}


def test_admission_rejected_start_does_not_count(spark, sf001):
    # Made-up run events for the test: a start with a bad version is refused,
    # so the completion after it has no start; a later clean start is taken.
    base = dict(log_id="l", schema_version="1.0", timestamp_utc="2026-01-01T00:00:00Z",
                parent_task="t", agent_name="a", requested_model="m", requested_reasoning="low",
                task_type="x", scope_summary="s", constraints=[], commands=[], files_changed=[],
                ml_ledger_event_ids=[], roadmap_step=None, git_commit_before=None,
                git_commit_after=None, outcome_summary=None, supervisor_decision=None,
                notes=None, duration_seconds=None)
    rows = [
        dict(base, seq=1, event_id="e1", agent_run_id="r1", event_type="started", status="started",
             schema_version="9"),
        dict(base, seq=2, event_id="e2", agent_run_id="r1", event_type="completed", status="completed"),
        dict(base, seq=3, event_id="e3", agent_run_id="r1", event_type="started", status="started"),
        dict(base, seq=4, event_id="e4", agent_run_id="r1", event_type="completed", status="completed"),
        dict(base, seq=5, event_id="e4", agent_run_id="r1", event_type="reviewed", status="reviewed"),
    ]
    schema = runs.load_run_events(spark, sf001).schema
    df = spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in rows], schema)
    got = {r["seq"]: r["reason"] for r in RL.admission(df, 1).collect()}
    assert got == {1: "contract", 2: "lifecycle", 3: None, 4: None, 5: "duplicate_id"}
