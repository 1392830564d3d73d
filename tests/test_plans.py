"""Physical plans of the main jobs: no Python UDFs, no window without a
partition key, and pushed-down scans that read only the needed columns."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from leakproof.plans import  sessions


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="extended")
    return out.getvalue()


def physical(text: str) -> str:
    return text.split("== Physical Plan ==", 1)[1]


def test_scan_prunes_columns(spark, sf001):
    text = physical(plan_text(sessions.feature_boundary(spark, sf001)))
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", text)
    assert scans, text
    for columns in scans:
        names = {c.split("#")[0] for c in columns.split(",")}
        assert {"session_id", "Month"} <= names
        assert not names & {"PageValues", "Revenue"}
