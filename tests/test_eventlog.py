"""Experiment-log rules: a clean experiment passes, and one injected fault
per rule is reported under that rule (and at that line)."""

from __future__ import annotations

import copy
import json

import pytest

from leakproof.operators import eventlog as EL

HASH_A = "a" * 64
HASH_B = "b" * 64
TARGET = "Revenue"
FEATURES = {
    "included": ["x1", "x2", "c1"], "categorical": ["c1"], "numeric": ["x1", "x2"],
    "excluded": [TARGET, "leaky"],
}
PIPELINE = {"library": "scikit-learn", "class": "sklearn.pipeline.Pipeline", "steps": [
    {"name": "prep", "class": "sklearn.compose.ColumnTransformer", "params": {"remainder": "drop"}},
    {"name": "model", "class": "sklearn.linear_model.LogisticRegression", "params": {"C": 1.0}},
]}
BASELINE_CV = {
    "baseline_model": {"class": "sklearn.linear_model.LogisticRegression", "params": {"C": 1.0}},
    "cv": {"strategy": "StratifiedGroupKFold", "folds": 5, "shuffle": False, "random_state": None},
    "metrics": {"average_precision_mean": 0.33}, "primary_metric": "average_precision_mean",
}
SECTIONS = {
    "leakage_audit": {"checked": True, "methods": ["duplicate audit"], "findings": [],
                      "prohibited_features": [TARGET, "leaky"]},
    "split": {"strategy": "random", "random_state": 7, "stratified": True, "stratify_by": TARGET,
              "train_fingerprint_sha256": HASH_A, "test_fingerprint_sha256": HASH_B},
    "features": FEATURES,
    "pipeline": PIPELINE,
    "baseline_cv": BASELINE_CV,
    "calibration": {"method": "none", "cv_folds": 5, "metrics_before": {"brier": 0.1},
                    "metrics_after": {"brier": 0.1}},
    "threshold": {"value": 0.25, "objective": "max_f2", "selection_split": "train_cv_oof",
                  "metric_name": "f2", "metric_value": 0.58},
}
NEEDS = {"dataset_audit": ["leakage_audit", "split", "features"],
         "baseline": ["pipeline", "baseline_cv"],
         "evaluation": ["pipeline", "baseline_cv", "calibration", "threshold"], "closeout": []}


def event(n: int, operation: str, status: str = "completed", experiment: str = "exp-1") -> dict:
    """A made-up, valid experiment event (invented for the test)."""
    e = {
        "schema_version": "2.0",
        "event_id": f"00000000-0000-4000-8000-{n:012d}",
        "timestamp_utc": f"2026-01-01T00:00:{n:02d}.5Z",
        "experiment_id": experiment, "operation": operation, "status": status,
        "commands": ["python -m study run"],
        "runtime": {"python_version": "3.12", "platform": "Linux", "executor": "w1",
                    "packages": {"numpy": "2.0"}},
        "dataset": {"name": "shop", "source": "export", "license": "cc-by",
                    "fingerprint_sha256": HASH_A,
                    "target": {"column": TARGET, "task_type": "binary_classification",
                               "positive_class": "TRUE"}},
        "artifacts": [{"path": f"ws/reports/{operation}.json", "sha256": HASH_B}],
        "decision": {"action": "continue", "rationale": f"{operation} done"},
    }
    for s in SECTIONS:
        e[s] = copy.deepcopy(SECTIONS[s]) if s in NEEDS[operation] else None
    if status != "completed":
        for s in ["dataset", *SECTIONS]:
            e[s] = None
        e["artifacts"] = []
        e["decision"] = {"action": {"failed": "stop", "skipped": "stop", "pending": "pending"}[status],
                         "rationale": "not done"}
        if status in ("pending", "skipped"):
            e["commands"], e["runtime"] = None, None
    return e


def clean_experiment() -> list[dict]:
    return [event(1, "dataset_audit"), event(2, "baseline"), event(3, "evaluation"),
            event(4, "closeout")]


def audit_rows(spark, lines: list[str]) -> set[tuple[int, str]]:
    return audit_logs(spark, {"log-1": lines})["log-1"]


def audit_logs(spark, logs: dict[str, list[str]]) -> dict[str, set[tuple[int, str]]]:
    """Audit several logs in one job; rows per log as (line number, rule).

    Logs are independent, so putting every case in its own log checks each
    case as if it were audited alone.
    """
    rows, seq = [], 0
    first = {}
    for log_id, lines in logs.items():
        first[log_id] = seq
        for line in lines:
            seq += 1
            rows.append((log_id, seq, line))
    log = spark.createDataFrame(rows, "log_id string, seq long, line string")
    out: dict[str, set[tuple[int, str]]] = {k: set() for k in logs}
    for r in EL.audit(log).collect():
        out[r["log_id"]].add((r["seq"] - first[r["log_id"]], r["rule"]))
    return out


def dumps(events: list[dict]) -> list[str]:
    return [json.dumps(e, separators=(",", ":")) for e in events]


def test_clean_experiment_passes(spark):
    assert audit_rows(spark, dumps(clean_experiment())) == set()


def test_pending_then_completed_passes(spark):
    events = [event(1, "dataset_audit", "pending"), event(2, "dataset_audit"), event(3, "baseline")]
    assert audit_rows(spark, dumps(events)) == set()


def _set(path: str, value):
    def change(e: dict) -> None:
        keys = path.split(".")
        target = e
        for k in keys[:-1]:
            target = target[k]
        target[keys[-1]] = value
    return change


def _drop(key: str):
    def change(e: dict) -> None:
        del e[key]
    return change


# (rule, line index 0-3 of the clean experiment, change)
FAULTS = [
    ("keys", 0, _drop("commands")),
    ("keys", 1, _set("extra", 1)),
    ("version", 0, _set("schema_version", "2.1")),
    ("event_id", 1, _set("event_id", "00000000-0000-4000-8000-00000000000A")),
    ("event_id", 1, _set("event_id", "00000000-0000-1000-8000-000000000002")),
    ("timestamp", 2, _set("timestamp_utc", "2026-01-01 00:00:03Z")),
    ("timestamp", 2, _set("timestamp_utc", "2026-02-30T00:00:03Z")),
    ("experiment_id", 0, _set("experiment_id", "-x")),
    ("operation", 3, _set("operation", "deploy")),
    ("status", 3, _set("status", "done")),
    ("text", 0, _set("decision.rationale", "  N/A ")),
    ("text", 0, _set("commands", ["run", "run"])),
    ("decision", 1, _set("decision.action", "pending")),
    ("runtime", 1, _set("runtime.packages", {})),
    ("payload", 3, _set("threshold", SECTIONS["threshold"])),
    ("payload", 0, _set("split", None)),
    ("numbers", 2, _set("threshold.metric_value", True)),
    ("dataset", 0, _set("dataset.fingerprint_sha256", "A" * 64)),
    ("dataset", 0, _set("dataset.target.task_type", "regression")),
    ("leakage", 0, _set("leakage_audit.prohibited_features", ["leaky"])),
    ("leakage", 0, _set("leakage_audit.checked", False)),
    ("split", 0, _set("split.random_state", None)),
    ("split", 0, _set("split.test_fingerprint_sha256", HASH_A)),
    ("features", 0, _set("features.included", ["x1", "x2", "c1", TARGET])),
    ("features", 0, _set("features.numeric", ["x1", "x2", "c1"])),
    ("pipeline", 1, _set("pipeline.steps", [PIPELINE["steps"][0]])),
    ("pipeline", 1, _set("pipeline.steps", [PIPELINE["steps"][0], dict(PIPELINE["steps"][1], name="prep")])),
    ("cv", 1, _set("baseline_cv.cv.folds", 1)),
    ("cv", 1, _set("baseline_cv.cv.shuffle", True)),
    ("cv", 1, _set("baseline_cv.primary_metric", "roc_auc_mean")),
    ("calibration", 2, _set("calibration.method", "platt")),
    ("threshold", 2, _set("threshold.value", 1.5)),
    ("threshold", 2, _set("threshold.selection_split", "test")),
    ("path", 2, _set("artifacts", [{"path": "/abs/x.json", "sha256": HASH_B}])),
    ("path", 2, _set("artifacts", [{"path": "ws\\x.json", "sha256": HASH_B}])),
    ("path", 2, _set("artifacts", [{"path": "ws/../x.json", "sha256": HASH_B}])),
    ("duplicate_path", 2, _set("artifacts", [{"path": "ws/x", "sha256": HASH_B},
                                              {"path": "ws/x", "sha256": HASH_B}])),
    ("hash", 2, _set("artifacts", [{"path": "ws/x", "sha256": "abc"}])),
    ("time_order", 2, _set("timestamp_utc", "2026-01-01T00:00:02.5Z")),
    ("duplicate_id", 2, _set("event_id", "00000000-0000-4000-8000-000000000002")),
    ("dataset_changed", 2, _set("dataset.name", "other shop")),
]


def test_each_fault_is_reported(spark):
    logs = {}
    for i, (_, index, change) in enumerate(FAULTS):
        events = clean_experiment()
        change(events[index])
        logs[f"fault-{i}"] = dumps(events)
    got = audit_logs(spark, logs)
    missed = [(rule, index, got[f"fault-{i}"]) for i, (rule, index, _) in enumerate(FAULTS)
              if (index + 1, rule) not in got[f"fault-{i}"]]
    assert not missed, missed


SCAN_CASES = [
    ("", "blank_line"),
    ("   ", "invalid_json"),
    ('{"a": 1', "invalid_json"),
    ('{"a": 1} {"b": 2}', "invalid_json"),
    ('{"a": NaN}', "non_finite"),
    ('{"a": -Infinity}', "non_finite"),
    ("[1, 2]", "not_object"),
    ('"text"', "not_object"),
    ("null", "not_object"),
    ('{"a":1}]garbage', "invalid_json"),
    ('{"a":1},2]garbage', "invalid_json"),
]


def test_scan_rules(spark):
    head = dumps(clean_experiment()[:1])
    got = audit_logs(spark, {f"scan-{i}": head + [line] for i, (line, _) in enumerate(SCAN_CASES)})
    wrong = [(line, rule, got[f"scan-{i}"]) for i, (line, rule) in enumerate(SCAN_CASES)
             if got[f"scan-{i}"] != {(2, rule)}]
    assert not wrong, wrong


LIFECYCLE_CASES = [
    ([event(1, "baseline")], "prerequisite", 1),
    ([event(1, "dataset_audit"), event(2, "evaluation")], "prerequisite", 2),
    ([event(1, "dataset_audit"), event(2, "baseline"), event(3, "dataset_audit")], "stage_order", 3),
    ([event(1, "dataset_audit"), event(2, "dataset_audit")], "repeat", 2),
    ([event(1, "dataset_audit", "pending"), event(2, "baseline")], "unresolved_pending", 2),
    ([event(1, "dataset_audit"), event(2, "closeout"), event(3, "closeout", "pending")],
     "after_closeout", 3),
    ([event(1, "dataset_audit", "failed"), event(2, "closeout")], "prerequisite", 2),
]


def test_stage_lifecycle(spark):
    got = audit_logs(spark, {f"life-{i}": dumps(events)
                             for i, (events, _, _) in enumerate(LIFECYCLE_CASES)})
    missed = [(rule, seq, got[f"life-{i}"]) for i, (_, rule, seq) in enumerate(LIFECYCLE_CASES)
              if (seq, rule) not in got[f"life-{i}"]]
    assert not missed, missed


def test_a_later_failure_does_not_undo_a_completed_stage(spark):
    # Made-up experiments whose audit or baseline fails after it was completed.
    audit = [event(1, "dataset_audit"), event(2, "dataset_audit", "failed"), event(3, "baseline")]
    baseline = [event(1, "dataset_audit"), event(2, "baseline"), event(3, "baseline", "failed"), event(4, "evaluation")]
    got = audit_logs(spark, {"a": dumps(audit), "b": dumps(baseline)})
    assert not [rule for rows in got.values() for _, rule in rows if rule == "prerequisite"]


def test_experiments_are_independent(spark):
    a = clean_experiment()
    b = [event(10 + i, e["operation"], experiment="exp-2") for i, e in enumerate(clean_experiment())]
    assert audit_rows(spark, dumps(a + b)) == set()


def test_numbers_rule_looks_at_numbers_only(spark):
    hexy = "9e9" + "5" * 61          # a digest with digits around an 'e'
    events = clean_experiment()
    for e in events:
        e["dataset"]["fingerprint_sha256"] = hexy
    clean = dumps(events)
    overflow = list(clean)
    overflow[2] = overflow[2].replace('"metric_value":0.58', '"metric_value":1e400')
    just_over = list(clean)
    just_over[2] = just_over[2].replace('"metric_value":0.58', '"metric_value":10e308')
    large = list(clean)
    large[2] = large[2].replace('"metric_value":0.58', '"metric_value":1e308')
    folds, seed = list(clean), list(clean)
    folds[2] = folds[2].replace('"cv_folds":5', '"cv_folds":true')
    seed[0] = seed[0].replace('"random_state":7', '"random_state":true')
    got = audit_logs(spark, {"hex": clean, "overflow": overflow, "just over": just_over,
                             "large": large, "folds": folds, "seed": seed})
    assert got["hex"] == set() and got["large"] == set()
    assert (3, "numbers") in got["overflow"] and (3, "numbers") in got["just over"]
    assert (3, "numbers") in got["folds"] and (1, "numbers") in got["seed"]


def test_equal_numbers_are_the_same_dataset(spark):
    texts = {"1": False, "1.0": False, "1e0": False, "10E-1": False, "2": True, '"1"': True}
    logs = {}
    for text in texts:
        lines = dumps(clean_experiment()[:2])
        logs[text] = [line.replace('"positive_class":"TRUE"', f'"positive_class":{value}')
                      for line, value in zip(lines, ["1", text])]
    got = audit_logs(spark, logs)
    assert {text: (2, "dataset_changed") in got[text] for text in texts} == texts
