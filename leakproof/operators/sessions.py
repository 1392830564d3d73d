"""Row-level operators on a raw labelled export: typing, identities, groups."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leakproof.functions.jsonenc import json_string_array
from leakproof.functions.text import (
    blank_to_null, is_blank, is_number_literal, is_plain_decimal, is_short_whole, is_whole_literal, strip_ws)
from leakproof.spec import TableSpec


def target_label(spec: TableSpec) -> Column:
    """True for the exact positive text, false for the exact negative, else null."""
    t = F.col(spec.target)
    return F.when(t == spec.positive, F.lit(True)).when(t == spec.negative, F.lit(False))


def session_labels(sessions: DataFrame, spec: TableSpec) -> DataFrame:
    """Key and ``target_label`` (null when the target text is not declared)."""
    return sessions.select(spec.key, target_label(spec).alias("target_label"))


def label_class(spec: TableSpec) -> Column:
    """'positive', 'negative' or 'invalid' from the raw target text."""
    lab = target_label(spec)
    return F.when(lab, "positive").when(~lab, "negative").otherwise("invalid")


def check_feature_boundary(sessions: DataFrame, spec: TableSpec) -> None:
    """Fail if a declared column is absent or an undeclared one is present."""
    declared = set(spec.features)
    allowed = declared | {spec.key, spec.target, *spec.prohibited}
    present = set(sessions.columns)
    missing = sorted(declared - present)
    extra = sorted(present - allowed)
    if missing or extra:
        raise ValueError(f"feature boundary: missing {missing}, undeclared {extra}")


def feature_boundary(sessions: DataFrame, spec: TableSpec) -> DataFrame:
    """Key and the declared features as raw text; target and prohibited dropped."""
    check_feature_boundary(sessions, spec)
    return sessions.select(spec.key, *spec.features)


def numeric_cell(c: str, whole: bool) -> tuple[Column, Column]:
    """(typed value, failed) of a numeric text column under the strict rule.

    Nearly all cells are plain digits, which one look tells; only others take the full rule.
    """
    raw = F.col(c)
    plain = F.coalesce(is_short_whole(raw) if whole else is_plain_decimal(raw), F.lit(False))
    text = strip_ws(raw)
    blank = is_blank(raw)
    literal = is_number_literal(text)
    value = text.try_cast("double")
    if whole:
        # Through a decimal, since a double loses digits beyond 2**53.
        exact = text.try_cast("decimal(38,10)")
        number = exact.try_cast("long")
        ok = blank | (is_whole_literal(text) & number.isNotNull())
        ok = F.coalesce(ok, F.lit(False))
        typed = F.when(~blank & ok, number)
    else:
        ok = blank | (literal & value.isNotNull())
        typed = F.when(~blank & ok, value)
    return F.when(plain, raw.try_cast("long" if whole else "double")).otherwise(typed), ~plain & ~ok


def typed_columns(spec: TableSpec, labelled: bool = True) -> tuple[list[Column], list[tuple[str, Column]]]:
    """Typed feature columns, and ``label`` if wanted, with the per-column failure flags."""
    typed, fails = [], []
    for c in spec.numeric:
        value, failed = numeric_cell(c, c in spec.count_columns)
        typed.append(value.alias(c))
        fails.append((c, failed))
    for c in spec.categorical:
        typed.append(blank_to_null(F.col(c)).alias(c))
    if labelled:
        label = target_label(spec)
        fails.append((spec.target, label.isNull()))
        typed.append(label.alias("label"))
    return typed, fails


def typed_frame(sessions: DataFrame, spec: TableSpec, labelled: bool = True) -> tuple[DataFrame, DataFrame]:
    """Typed rows that cast cleanly, and a quarantine of (key, column, value).

    Numeric text must be a plain decimal literal after trimming white space;
    count columns accept a whole value such as ``12.0`` or ``1e3``.  The label
    is true only for the exact positive text; without ``labelled`` the target is
    neither read nor returned.
    """
    typed, fails = typed_columns(spec, labelled)
    flagged = sessions.select(
        spec.key, *typed,
        F.array(*[F.when(f, F.struct(F.lit(c).alias("column"), F.col(c).alias("value")))
                  for c, f in fails]).alias("_fails"),
    )
    any_fail = F.exists("_fails", lambda x: x.isNotNull())
    ok = flagged.where(~any_fail).drop("_fails")
    quarantine = flagged.where(any_fail).select(
        spec.key, F.explode(F.filter("_fails", lambda x: x.isNotNull())).alias("f")
    ).select(spec.key, F.col("f.column").alias("column"), F.col("f.value").alias("value"))
    return ok, quarantine


def row_sha256(spec: TableSpec) -> Column:
    """SHA-256 of the compact JSON ``[key, [all export values]]``."""
    text = F.concat(
        F.lit("["), F.col(spec.key).cast("string"), F.lit(","),
        json_string_array([F.col(c) for c in spec.export_columns], ascii_only=False),
        F.lit("]"),
    )
    return F.sha2(text, 256)


def group_sha256(spec: TableSpec) -> Column:
    """SHA-256 of the compact ASCII JSON array of the feature values."""
    return F.sha2(json_string_array([F.col(c) for c in spec.group_columns], ascii_only=True), 256)


def row_identity(sessions: DataFrame, spec: TableSpec) -> DataFrame:
    return sessions.select(spec.key, row_sha256(spec).alias("row_sha256"))


def feature_group_id(sessions: DataFrame, spec: TableSpec) -> DataFrame:
    return sessions.select(spec.key, group_sha256(spec).alias("group_id"))


def grouped_sessions(sessions: DataFrame, spec: TableSpec) -> DataFrame:
    """Key, group_id and target_label of every session."""
    return sessions.select(
        spec.key, group_sha256(spec).alias("group_id"), target_label(spec).alias("target_label"))


def any_of(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds)
