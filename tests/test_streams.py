"""Streaming jobs: fed in several files and restarted midway, they end equal
to their batch counterparts."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakproof.operators import runlog as RL
from leakproof.plans import runs, scores, streams
from leakproof.workspace import fresh_path, read_table


def _append_chunks(df: DataFrame, folder: str, chunk: F.Column, parts: list[int]) -> None:
    """Write the rows of each chunk number as its own later file in ``folder``."""
    for i in parts:
        df.where(chunk == i).coalesce(1).write.mode("append").parquet(folder)


def _same(got: DataFrame, want: DataFrame) -> None:
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def _run_in_two_stops(spark, data_dir, table, job, chunk, n_chunks=4):
    """Stream half the chunks, stop, add the rest, continue from the checkpoint."""
    df = read_table(spark, data_dir, table)
    base = fresh_path(spark, f"stream_test_{table}")
    source, checkpoint, sink = base + "/source", base + "/checkpoint", base + "/sink"
    _append_chunks(df, source, chunk, list(range(n_chunks // 2)))
    job(spark, data_dir, source=source, checkpoint=checkpoint, sink=sink, max_files_per_trigger=1)
    _append_chunks(df, source, chunk, list(range(n_chunks // 2, n_chunks)))
    return job(spark, data_dir, source=source, checkpoint=checkpoint, sink=sink,
               max_files_per_trigger=1)


def _seq_chunk(spark, data_dir, table, n=4):
    lo, hi = read_table(spark, data_dir, table).agg(F.min("seq"), F.max("seq")).first()
    width = (hi - lo) // n + 1
    return F.floor((F.col("seq") - F.lit(lo)) / F.lit(width)).cast("int")


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_scored_counts_equal_batch(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    # A random chunk per row sends exact copies of a row to different files.
    chunk = F.floor(F.rand(7) * 4).cast("int")
    got = _run_in_two_stops(spark, data_dir, "scored_rows", streams.stream_scored_counts, chunk)
    _same(got, scores.confusion_matrix(spark, data_dir))


@pytest.mark.parametrize("folder", ["odd"])
def test_run_durations_equal_batch(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    chunk = _seq_chunk(spark, data_dir, "run_events")
    got = _run_in_two_stops(spark, data_dir, "run_events", streams.stream_run_durations, chunk)
    _same(got, runs.run_durations(spark, data_dir))


def test_second_start_in_a_later_batch_retracts(spark, sf001):
    # Made-up run events: run r1's completion is paired after its start;
    # a second start arriving in a later file removes the pair.
    schema = read_table(spark, sf001, "run_events").schema
    base = dict(log_id="l", schema_version="1.0", parent_task="t", agent_name="a",
                requested_model="m", requested_reasoning="low", task_type="x",
                scope_summary="s", constraints=[], commands=[], files_changed=[],
                ml_ledger_event_ids=[], roadmap_step=None, git_commit_before=None,
                git_commit_after=None, outcome_summary=None, supervisor_decision=None,
                notes=None, duration_seconds=None)
    rows = [
        dict(base, seq=1, event_id="e1", agent_run_id="r1", event_type="started",
             status="started", timestamp_utc="2026-01-01T00:00:00Z"),
        dict(base, seq=2, event_id="e2", agent_run_id="r1", event_type="completed",
             status="completed", timestamp_utc="2026-01-01T00:00:01.5Z"),
        dict(base, seq=3, event_id="e3", agent_run_id="r2", event_type="completed",
             status="completed", timestamp_utc="2026-01-01T00:00:05Z"),
        dict(base, seq=4, event_id="e4", agent_run_id="r2", event_type="started",
             status="started", timestamp_utc="2026-01-01T00:00:02Z"),
        dict(base, seq=5, event_id="e5", agent_run_id="r1", event_type="started",
             status="started", timestamp_utc="2026-01-01T00:00:03Z"),
    ]
    df = spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in rows], schema)
    folder = fresh_path(spark, "stream_retract")
    source, checkpoint, sink = folder + "/source", folder + "/checkpoint", folder + "/sink"
    _append_chunks(df, source, F.when(F.col("seq") <= 2, 0).when(F.col("seq") <= 4, 1)
                   .otherwise(2), [0, 1])
    first = streams.stream_run_durations(spark, sf001, source=source, checkpoint=checkpoint,
                                         sink=sink, max_files_per_trigger=1)
    assert sorted((r["seq"], r["duration_seconds"]) for r in first.collect()) == [(2, 1.5), (3, 3.0)]
    _append_chunks(df, source, F.when(F.col("seq") <= 2, 0).when(F.col("seq") <= 4, 1)
                   .otherwise(2), [2])
    second = streams.stream_run_durations(spark, sf001, source=source, checkpoint=checkpoint,
                                          sink=sink, max_files_per_trigger=1)
    assert [(r["seq"], r["duration_seconds"]) for r in second.collect()] == [(3, 3.0)]
    _same(second, RL.durations(df))
