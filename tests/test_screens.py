"""Calibration, column screening, leaderboard and scorecard against plain versions."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from leakproof.operators import calibration as C
from leakproof.plans import runs, screens, sessions
from leakproof.spec import SESSION_SPEC
from tests.conftest import duck
from tests.test_eventlog import dumps


def isotonic(scores, labels):
    """Distinct scores and their fit by the greatest of all running means from the left."""
    xs = sorted(set(scores))
    total = {x: [0, 0] for x in xs}
    for s, y in zip(scores, labels):
        total[s][0] += 1
        total[s][1] += y
    n, p = (np.array([total[x][k] for x in xs], float) for k in (0, 1))
    mean = lambda a, b: p[a:b + 1].sum() / n[a:b + 1].sum()
    return xs, [max(min(mean(a, b) for b in range(k, len(xs))) for a in range(k + 1)) for k in range(len(xs))]


@pytest.mark.parametrize("slice_size", [3, 500_000])
def test_calibration_equals_the_plain_fit(spark, monkeypatch, slice_size):
    monkeypatch.setattr(C, "SCORES_PER_TASK", slice_size)
    rng = random.Random(4)
    rows = []
    for name, folds, values in (("ties", 3, 8), ("fine", 4, 10_000), ("one fold", 1, 10)):
        for _ in range(70):
            score = rng.randrange(values) / values
            rows.append((name, rng.randrange(folds), rng.random() < 0.2 + 0.5 * score, score))
    frame = spark.createDataFrame(rows, "name string, fold int, label boolean, score double")
    fitted = C.calibrate_out_of_fold(frame, ["name"])
    got = {(r["name"], r["fold"], r["score"]): r["calibrated"] for r in fitted.collect()}
    for (name, fold, score), value in got.items():
        fit = [(s, y) for n, f, y, s in rows if n == name and f != fold]
        if not fit:
            assert value is None
            continue
        assert abs(value - np.interp(score, *isotonic(*zip(*fit)))) < 1e-12
    assert set(got) == {(n, f, s) for n, f, _, s in rows}
    errors = {r["name"]: r for r in C.calibration_errors(fitted, ["name"]).collect()}
    assert errors["one fold"]["brier_after"] is None
    for name, r in errors.items():
        own = [(s, y, got[name, f, s]) for n, f, y, s in rows if n == name]
        assert r["n_rows"] == 70 and abs(r["brier_before"] - np.mean([(s - y) ** 2 for s, y, _ in own])) < 1e-12
        if name != "one fold":
            assert abs(r["brier_after"] - np.mean([(c - y) ** 2 for _, y, c in own])) < 1e-12


def test_columns_are_ranked_like_all_pairs(spark):
    # Made-up sessions: PageValues gives the outcome away, Region is constant.
    rng = random.Random(6)
    rows = []
    for k in range(60):
        bought = rng.random() < 0.4
        row = {c: str(rng.randrange(4)) for c in SESSION_SPEC.export_columns}
        row |= {"PageValues": "1.5" if bought else "0", "Region": "1", "BounceRates": rng.choice(["0.1", "n/a", " ", "0.2"]),
                "Month": rng.choice(["May", "Nov ", None, "Mar"]), "Revenue": "TRUE" if bought else "FALSE"}
        rows.append((k, *(row[c] for c in SESSION_SPEC.export_columns)))
    rows.append((99, *["7"] * 17, "true"))
    frame = spark.createDataFrame(rows, "session_id long, " + ", ".join(f"{c} string" for c in SESSION_SPEC.export_columns))
    got = {r["column_name"]: r for r in sessions.column_separation(frame, SESSION_SPEC).collect()}
    assert set(got) == set(SESSION_SPEC.export_columns) - {"Revenue"}
    for place, column in enumerate(SESSION_SPEC.export_columns[:-1], 1):
        cells = [(r[place], r[-1] == "TRUE") for r in rows[:-1] if r[place] and r[place].strip() and r[place] != "n/a"]
        if column in SESSION_SPEC.categorical:
            shares = defaultdict(list)
            for value, label in cells:
                shares[value.strip()].append(label)
            cells = [(np.mean(shares[v.strip()]), y) for v, y in cells]
        up, down = ([float(v) for v, y in cells if y == side] for side in (True, False))
        auc = np.mean([(a > b) + (a == b) / 2 for a in up for b in down])
        r = got[column]
        assert (r["n_rows"], r["n_positive"]) == (len(cells), len(up))
        assert abs(r["roc_auc"] - auc) < 1e-12 and abs(r["separation"] - max(auc, 1 - auc)) < 1e-12
    assert got["PageValues"]["separation"] == 1.0 and got["Region"]["separation"] == 0.5


def small_sessions(spark, n):
    """Made-up sessions on all sides of a split, most features equal."""
    rng = random.Random(7)
    rows = []
    for k in range(n):
        row = dict.fromkeys(SESSION_SPEC.export_columns, "1")
        for column, values in (("Month", ["May", "may", None, ""]), ("Administrative", ["1", "2", "n/a", "12"]), ("Browser", "12"),
                               ("Revenue", ["TRUE", "FALSE", None]), ("PageValues", "123")):
            row[column] = rng.choice(values)
        rows.append((k, rng.choice(["train", "train", "test", "missing", "conflict"]), *row.values()))
    schema = "session_id long, split string, " + ", ".join(f"{c} string" for c in SESSION_SPEC.export_columns)
    return [dict(zip(["session_id", "split", *SESSION_SPEC.export_columns], r)) for r in rows], spark.createDataFrame(rows, schema)


def test_near_twins_equal_all_pairs(spark):
    rows, frame = small_sessions(spark, 90)
    want = defaultdict(lambda: [0, 0])
    for a in (r for r in rows if r["split"] == "test"):
        for b in (r for r in rows if r["split"] == "train"):
            apart = [c for c in SESSION_SPEC.features if a[c] != b[c]]
            if len(apart) == 1:
                want[a["session_id"], apart[0]][0] += 1
                want[a["session_id"], apart[0]][1] += a["Revenue"] == b["Revenue"]
    got = {(r["session_id"], r["column_name"]): [r["n_twins"], r["n_same_label"]]
           for r in screens.near_twins(frame, SESSION_SPEC).collect()}
    assert got == dict(want) and len(got) > 10


def test_drift_equals_the_plain_distances(spark):
    rows, frame = small_sessions(spark, 150)
    got = {r["column_name"]: r for r in screens.column_drift(frame, SESSION_SPEC).collect()}
    assert set(got) == set(SESSION_SPEC.features)
    for column, r in got.items():
        sides = [[row[column] for row in rows if row["split"] == s] for s in ("train", "missing")]
        own = [[v.strip() for v in side if v and v.strip() and v != "n/a"] for side in sides]
        assert [r["n_train"], r["n_new"]] == [len(v) for v in own]
        for gap, side, left in zip((r["gap_train"], r["gap_new"]), sides, own):
            assert abs(gap - (1 - len(left) / len(side))) < 1e-12
        values = set(own[0] + own[1])
        if column in SESSION_SPEC.categorical:
            distance = sum(abs(own[0].count(v) / len(own[0]) - own[1].count(v) / len(own[1])) for v in values) / 2
        else:
            below = lambda side, x: np.mean([float(v) <= float(x) for v in side])
            distance = max(abs(below(own[0], x) - below(own[1], x)) for x in values)
        assert abs(r["distance"] - distance) < 1e-12


SCORECARD_SQL = """
WITH bad AS (
  SELECT agent_run_id FROM (
    SELECT agent_run_id, seq,
      CASE WHEN event_type = 'started' THEN 's' WHEN event_type = 'reviewed' THEN 'r'
           WHEN event_type <> 'correction' THEN 'e' END AS k FROM run_events)
  WHERE k IS NOT NULL GROUP BY agent_run_id
  HAVING string_agg(k, '' ORDER BY seq) NOT IN ('s', 'se', 'ser')),
runs AS (
  SELECT agent_run_id, any_value(requested_model) FILTER (event_type = 'started') AS requested_model,
    any_value(task_type) FILTER (event_type = 'started') AS task_type,
    max(event_type) FILTER (event_type IN ('completed', 'failed', 'interrupted')) AS e,
    count(*) FILTER (event_type = 'reviewed') AS reviews,
    count(*) FILTER (event_type = 'reviewed' AND supervisor_decision = 'accept') AS accepted
  FROM run_events WHERE agent_run_id NOT IN (SELECT agent_run_id FROM bad) GROUP BY agent_run_id)
SELECT requested_model, task_type, count(*), count(*) FILTER (e = 'completed'), count(*) FILTER (e = 'failed'),
  count(*) FILTER (e = 'interrupted'), count(*) FILTER (e IS NULL), count(*) FILTER (e IS NOT NULL AND reviews = 0),
  sum(accepted)::BIGINT
FROM runs WHERE requested_model IS NOT NULL GROUP BY ALL
"""


def test_scorecard_counts(spark, sf001, odd):
    for folder in (sf001, odd):
        got = {tuple(r)[:9] for r in runs.worker_scorecard(spark, folder).collect()}
        assert got == set(duck(folder).execute(SCORECARD_SQL).fetchall()) and got


def test_profile_digests_are_short_and_tell_nulls_apart(spark):
    rows = spark.createDataFrame([("a", None), ("a", ""), ("a", "null"), ("A", ""), ("a", "")], "x string, y string")
    found = [bytes(r["d"]) for r in rows.select(screens.profile_digest(["x", "y"]).alias("d")).collect()]
    assert {len(d) for d in found} == {16} and len(set(found)) == 4 and found[1] == found[4]
