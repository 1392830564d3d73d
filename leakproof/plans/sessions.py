"""Jobs over the session export and its frozen split membership.

They audit the raw export, freeze and check the stratified group-safe holdout
split, and build the cross-validation folds that model fitting uses.  The
folder ``data_dir`` holds ``web_sessions`` and ``frozen_membership``.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakproof.functions.frames import join_large, require_empty
from leakproof.operators import audit as A
from leakproof.operators import metrics as M
from leakproof.operators import sessions as S
from leakproof.operators import splits as SP
from leakproof.operators.membership import (
    MEMBER_KEY, attach_membership_frame, membership_coverage as coverage_rows)
from leakproof.sources.keyless_csv import read_keyless_csv
from leakproof.spec import SESSION_SPEC, TableSpec
from leakproof.workspace import fresh_path, materialize, read_table

SPEC = SESSION_SPEC


def load_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "web_sessions")


def load_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "frozen_membership")


def sessions_with_split(spark: SparkSession, data_dir: str, spec: TableSpec = SPEC,
                        membership: DataFrame | None = None) -> DataFrame:
    """key, group_id, target_label and membership side of every session.

    ``membership`` defaults to the stored ``frozen_membership`` table.
    """
    sessions = load_sessions(spark, data_dir)
    grouped = S.grouped_sessions(sessions, spec)
    if membership is None:
        membership = load_membership(spark, data_dir)
    sides = attach_membership_frame(sessions, membership, spec.key)
    return join_large(grouped, sides, spec.key)


# --- row level ---------------------------------------------------------------

def feature_boundary(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.feature_boundary(load_sessions(spark, data_dir), SPEC)


def typed_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed sessions; rows that do not cast go to a quarantine table."""
    ok, quarantine = S.typed_frame(load_sessions(spark, data_dir), SPEC)
    quarantine.write.parquet(fresh_path(spark, "typed_quarantine"))
    return ok


def row_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.row_identity(load_sessions(spark, data_dir), SPEC)


def feature_group_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.feature_group_id(load_sessions(spark, data_dir), SPEC)


def attach_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    return attach_membership_frame(
        load_sessions(spark, data_dir), load_membership(spark, data_dir), SPEC.key)


def membership_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage_rows(load_sessions(spark, data_dir), load_membership(spark, data_dir), SPEC.key)


# --- audit -------------------------------------------------------------------

def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.missing_profile(load_sessions(spark, data_dir), list(SPEC.columns))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.duplicate_rows(load_sessions(spark, data_dir), list(SPEC.export_columns))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per raw target value.

    The verdict, which fails when any value is undeclared, is written to a
    ``class_balance_verdict`` table.
    """
    balance = materialize(A.class_balance(load_sessions(spark, data_dir), SPEC))
    class_balance_verdict(balance).write.parquet(fresh_path(spark, "class_balance_verdict"))
    return balance


def class_balance_verdict(balance: DataFrame) -> DataFrame:
    """One row: ``passed``, and how many values and rows are undeclared."""
    undeclared = balance.where(~F.col("valid")).agg(
        F.count("*").alias("undeclared_values"),
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("undeclared_rows"))
    return undeclared.select((F.col("undeclared_values") == 0).alias("passed"), "*")


def feature_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    grouped = S.grouped_sessions(load_sessions(spark, data_dir), SPEC)
    return A.feature_groups(grouped, SPEC.key)


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.label_conflicts(feature_groups(spark, data_dir))


def holdout_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.holdout_leakage(sessions_with_split(spark, data_dir))


def _split_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    sessions = load_sessions(spark, data_dir)
    sides = attach_membership_frame(sessions, load_membership(spark, data_dir), SPEC.key)
    return join_large(sessions.select(SPEC.key, S.label_class(SPEC).alias("label")), sides, SPEC.key)


def split_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.split_class_counts(_split_labels(spark, data_dir))


def split_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.split_fingerprint(load_membership(spark, data_dir))


def _rate_text(x: float) -> str:
    from decimal import ROUND_HALF_EVEN, Decimal
    return str(Decimal(repr(x)).quantize(Decimal("0.000001"), rounding=ROUND_HALF_EVEN))


def audit_report(sessions: DataFrame, membership: DataFrame, spec: TableSpec = SPEC) -> DataFrame:
    """The combined audit as one long ``(section, name, value)`` table.

    Each part is a small aggregate; only those few numbers reach the driver.
    The parts are independent jobs and are submitted together from driver
    threads, so small parts do not wait for each other.
    """
    spark = sessions.sparkSession
    grouped = S.grouped_sessions(sessions, spec)
    sides = attach_membership_frame(sessions, membership, spec.key)
    labelled = join_large(sessions.select(spec.key, S.label_class(spec).alias("label")), sides, spec.key)
    jobs = {
        # The missing-cell profile is one aggregate that also counts the rows.
        "missing": lambda: A.missing_profile(sessions, list(sessions.columns)).collect(),
        "dup": lambda: A.duplicate_rows(sessions, list(spec.export_columns)).first(),
        "balance": lambda: A.class_balance(sessions, spec).collect(),
        "groups": lambda: A.feature_groups(grouped, spec.key).agg(
            F.count(F.lit(1)).alias("n_groups"),
            F.sum(F.when(F.col("n_rows") > 1, 1).otherwise(0)).alias("n_multi_row_groups"),
            F.sum(F.when((F.col("n_positive") > 0) & (F.col("n_negative") > 0), 1).otherwise(0))
            .alias("n_mixed_groups"),
        ).first(),
        "split": lambda: A.split_class_counts(labelled).collect(),
        "fingerprint": lambda: A.split_fingerprint(membership).collect(),
    }
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = {name: pool.submit(job) for name, job in jobs.items()}
        got = {name: f.result() for name, f in futures.items()}

    rows: list[tuple[str, str, str]] = []
    missing = got["missing"]
    n_rows = missing[0]["n_rows"] if missing else 0
    rows += [("shape", "n_rows", str(n_rows)), ("shape", "n_columns", str(len(sessions.columns)))]
    for r in missing:
        rows.append(("missing", r["column_name"], str(r["n_missing"])))
    rows.append(("duplicates", "n_surplus", str(got["dup"]["n_surplus"])))
    positive_rate = 0.0
    for r in got["balance"]:
        name = "null" if r["value"] is None else r["value"]
        rows.append(("class", name, str(r["n_rows"])))
        if r["value"] == spec.positive:
            positive_rate = r["share"]
    rows.append(("class", "positive_rate", _rate_text(positive_rate)))
    g = got["groups"]
    for c in ("n_groups", "n_multi_row_groups", "n_mixed_groups"):
        rows.append(("groups", c, str(g[c] or 0)))
    counts = {(r["split"], r["label"]): r["n_rows"] for r in got["split"]}
    for side in ("train", "test"):
        for lab in ("positive", "negative"):
            rows.append(("split", f"{side}_{lab}", str(counts.get((side, lab), 0))))
    for r in got["fingerprint"]:
        rows.append(("fingerprint", r["split"], r["fingerprint"]))
    return spark.createDataFrame(rows, "section string, name string, value string")


def dataset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit report of the sessions and membership, written and returned."""
    report = audit_report(load_sessions(spark, data_dir), load_membership(spark, data_dir))
    report.write.json(fresh_path(spark, "audit_report"))
    return report


def split_checks(sessions: DataFrame, membership: DataFrame, record: DataFrame,
                 spec: TableSpec = SPEC, current: DataFrame | None = None) -> DataFrame:
    """Compare the tables with a stored audit record: (check, expected, actual, ok).

    ``current`` is the audit of the tables as they are now; it is computed
    unless the caller already has it.
    """
    spark = sessions.sparkSession
    rec = {(r["section"], r["name"]): r["value"] for r in record.collect()}
    if current is None:
        current = audit_report(sessions, membership, spec)
    current = {(r["section"], r["name"]): r["value"] for r in current.collect()}
    n_cov = coverage_rows(sessions, membership, spec.key).count()
    grouped = S.grouped_sessions(sessions, spec)
    sides = attach_membership_frame(sessions, membership, spec.key)
    crossing = A.holdout_leakage(join_large(grouped, sides, spec.key)).first()["n_crossing_groups"]
    ident = S.row_identity(sessions, spec).withColumnRenamed(spec.key, MEMBER_KEY) \
        .withColumnRenamed("row_sha256", "_actual")
    bad_hashes = join_large(membership, ident, MEMBER_KEY, "left").where(
        ~F.col("row_sha256").eqNullSafe(F.col("_actual"))).count()

    def rows_of(d, side):
        return str(int(d.get(("split", f"{side}_positive"), 0))
                   + int(d.get(("split", f"{side}_negative"), 0)))

    checks = [
        ("coverage", "0", str(n_cov)),
        ("crossing_groups", "0", str(crossing)),
        ("train_fingerprint", rec.get(("fingerprint", "train")),
         current.get(("fingerprint", "train"))),
        ("test_fingerprint", rec.get(("fingerprint", "test")), current.get(("fingerprint", "test"))),
        ("train_rows", rows_of(rec, "train"), rows_of(current, "train")),
        ("test_rows", rows_of(rec, "test"), rows_of(current, "test")),
        ("train_positive", rec.get(("split", "train_positive")),
         current.get(("split", "train_positive"))),
        ("test_positive", rec.get(("split", "test_positive")),
         current.get(("split", "test_positive"))),
        ("row_hashes", "0", str(bad_hashes)),
    ]
    return spark.createDataFrame(
        [(c, e, a, e is not None and e == a) for c, e, a in checks],
        "check string, expected string, actual string, ok boolean")


def frozen_split_check(spark: SparkSession, data_dir: str,
                       record: DataFrame | None = None) -> DataFrame:
    """Check the tables against a stored audit ``record`` (by default, the
    audit of the same tables, computed once and used on both sides)."""
    sessions, membership = load_sessions(spark, data_dir), load_membership(spark, data_dir)
    current = audit_report(sessions, membership)
    return split_checks(sessions, membership, record if record is not None else current,
                        current=current)


# --- splitting ---------------------------------------------------------------

def _labelled_groups(sessions: DataFrame, spec: TableSpec, on_invalid: str) -> DataFrame:
    grouped = S.grouped_sessions(sessions, spec)
    if on_invalid == "raise":
        bad = grouped.where(F.col("target_label").isNull()).limit(1).collect()
        if bad:
            raise SP.SplitError(f"session {bad[0][spec.key]} has an undeclared target value")
    return grouped.where(F.col("target_label").isNotNull())


def stratified_group_holdout(spark: SparkSession, data_dir: str, on_conflict: str = "drop",
                             fraction: float = SPEC.test_fraction,
                             seed: int = SPEC.seed) -> DataFrame:
    rows = _labelled_groups(load_sessions(spark, data_dir), SPEC, "drop")
    return SP.stratified_group_holdout(rows, SPEC.key, fraction, seed, on_conflict)


def conflict_free_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop mixed-label groups and unlabeled rows, split the rest, say why."""
    sessions = load_sessions(spark, data_dir)
    grouped = materialize(S.grouped_sessions(sessions, SPEC))
    labelled = grouped.where(F.col("target_label").isNotNull())
    groups = A.feature_groups(grouped, SPEC.key)
    mixed = A.label_conflicts(groups).select("group_id")
    kept = join_large(labelled, mixed, "group_id", "left_anti")
    split = SP.stratified_group_holdout(kept, SPEC.key, SPEC.test_fraction, SPEC.seed, "raise")
    dropped_label = grouped.where(F.col("target_label").isNull()).select(
        SPEC.key, F.lit("dropped_label").alias("split"))
    dropped_conflict = join_large(labelled, mixed, "group_id", "left_semi").select(
        SPEC.key, F.lit("dropped_conflict").alias("split"))
    return split.unionByName(dropped_conflict).unionByName(dropped_label)


def freeze_split(sessions: DataFrame, path: str, spec: TableSpec = SPEC,
                 on_invalid: str = "raise", on_conflict: str = "raise") -> DataFrame:
    """Audit-and-freeze: validate the header, split, and write the membership.

    The membership ``(split, source_row_index, row_sha256)`` is written with
    ``errorifexists``: a frozen split is never overwritten.
    """
    if tuple(sessions.columns) != spec.columns:
        raise ValueError(f"header differs from the declared columns: {sessions.columns}")
    rows = _labelled_groups(sessions, spec, on_invalid)
    split = SP.stratified_group_holdout(rows, spec.key, spec.test_fraction, spec.seed, on_conflict)
    ident = S.row_identity(sessions, spec)
    membership = join_large(split, ident, spec.key).select(
        spec.key, "split", "row_sha256")
    # Checkpointed first: the ordered write samples its input for range
    # boundaries and then reads it again.
    out = materialize(membership.select("split", F.col(spec.key).alias(MEMBER_KEY), "row_sha256"))
    out.orderBy(F.col("split").desc(), MEMBER_KEY).write.mode("errorifexists").parquet(path)
    frozen = sessions.sparkSession.read.parquet(path)
    audit_report(sessions, frozen, spec).write.mode("errorifexists").json(path + "_audit")
    return frozen.select(F.col(MEMBER_KEY).alias(spec.key), "split", "row_sha256")


def audit_and_freeze_split(spark: SparkSession, data_dir: str, on_invalid: str = "drop",
                           on_conflict: str = "drop") -> DataFrame:
    return freeze_split(load_sessions(spark, data_dir), fresh_path(spark, "membership"),
                        SPEC, on_invalid, on_conflict)


def freeze_usable_rows(table: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame, bool]:
    """Split the rows a model can use; return them, their membership and the verdict.

    Rows with a value that does not cast, or in a group of equal features with both
    labels, are left out and written with the reason.  The split of the others is
    stored with its audit record, and both are checked against the rows again.
    """
    spark, key = table.sparkSession, spec.key
    typed, failing = S.typed_frame(table, spec)
    grouped = materialize(join_large(S.grouped_sessions(table, spec), typed.select(key), key, "left_semi"))
    left_out = materialize(left_out_sessions(grouped, key).select(key, "reason").unionByName(
        failing.select(key, F.lit("value_does_not_cast").alias("reason")).distinct()))
    left_out.write.parquet(fresh_path(spark, "split_left_out"))
    usable = materialize(join_large(table, left_out.select(key), key, "left_anti").select(*table.columns))
    path = fresh_path(spark, "membership")
    freeze_split(usable, path, spec)
    membership = spark.read.parquet(path)
    checks = materialize(split_checks(usable, membership, spark.read.json(path + "_audit"), spec))
    checks.write.parquet(fresh_path(spark, "split_checks"))
    return usable, membership, checks.where(~F.col("ok")).isEmpty()


def folded_train_rows(table: DataFrame, membership: DataFrame, spec: TableSpec) -> DataFrame:
    """Typed train rows of a frozen split with their fold, after checking the folds."""
    sides = attach_membership_frame(table, membership, spec.key)
    grouped = materialize(join_large(S.grouped_sessions(table, spec), sides, spec.key))
    train = grouped.where("split = 'train'").select(spec.key, "group_id", "target_label")
    folds = materialize(SP.stratified_group_kfold(train, spec.key, spec.folds, spec.seed, "raise"))
    # A small table can leave a fold without a class; its metrics are null then.
    checks = SP.fold_checks(folds, grouped, spec.key, spec.folds)
    require_empty(checks.where(~F.col("ok") & ~F.col("check").isin("empty_fold", "one_class_fold")), "fold validation")
    return materialize(join_large(folds, S.typed_frame(table, spec)[0], spec.key))


def keyless_export_freeze(spark: SparkSession, csv_path: str) -> DataFrame:
    """Key a CSV export by file position and freeze its holdout split as CSV.

    Rows with an undeclared target, or in a group of equal features with both
    labels, are left out of the split and written with the reason.
    """
    spec = replace(SPEC, key=MEMBER_KEY, columns=(MEMBER_KEY, *SPEC.export_columns))
    base = fresh_path(spark, "keyless_export")
    read_keyless_csv(spark, csv_path, spec.export_columns, spec.key).write.parquet(f"{base}/rows")
    rows = spark.read.parquet(f"{base}/rows")
    grouped = materialize(S.grouped_sessions(rows, spec))
    labelled = F.col("target_label").isNotNull()
    left_out_sessions(grouped.where(labelled), spec.key).select(spec.key, "reason").unionByName(
        grouped.where(~labelled).select(spec.key, F.lit("undeclared_target").alias("reason"))).write.parquet(
        f"{base}/left_out")
    frozen = freeze_split(rows, f"{base}/membership", spec, "drop", "drop")
    frozen.select("split", spec.key, "row_sha256").orderBy(F.desc("split"), spec.key).write.option(
        "header", "true").csv(f"{base}/membership_csv")
    return spark.read.option("header", "true").schema(
        f"split string, {spec.key} long, row_sha256 string").csv(f"{base}/membership_csv").select(
        spec.key, "split", "row_sha256")


# --- columns -----------------------------------------------------------------

def column_values(sessions: DataFrame, spec: TableSpec, columns: tuple[str, ...], keep: str) -> DataFrame:
    """``keep, column_name, number, category``: one row per session and column.

    Cells read as in the typed frame, each by itself; one that is blank or does not
    cast has neither value.
    """
    none = lambda kind: F.lit(None).cast(kind)
    number = lambda c: none("double") if c in spec.categorical else S.numeric_cell(c, c in spec.count_columns)[0].cast("double")
    category = lambda c: S.blank_to_null(c) if c in spec.categorical else none("string")
    cells = [F.struct(F.lit(c).alias("column_name"), number(c).alias("number"), category(c).alias("category"))
             for c in columns]
    return sessions.select(keep, F.explode(F.array(*cells)).alias("cell")).select(keep, "cell.*")


def column_separation(sessions: DataFrame, spec: TableSpec) -> DataFrame:
    """How well each column alone ranks positive above negative rows.

    Numbers rank as they are, categories by their share of positives.  All columns
    are counted in one pass, as one row per column and distinct value.
    """
    columns = tuple(c for c in spec.export_columns if c in spec.features + spec.prohibited)
    labelled = sessions.withColumn("label", S.target_label(spec)).where("label is not null")
    values = column_values(labelled, spec, columns, "label").where("number is not null or category is not null")
    counts = values.groupBy("column_name", "number", "category").agg(
        F.count_if("label").alias("pos"), F.count_if(~F.col("label")).alias("neg"))
    hist = materialize(counts.groupBy("column_name", F.coalesce(
        "number", F.col("pos") / (F.col("pos") + F.col("neg"))).alias("score")).agg(
        F.sum("pos").alias("pos"), F.sum("neg").alias("neg")))
    sizes = hist.groupBy("column_name").agg(
        F.sum(F.col("pos") + F.col("neg")).alias("n_rows"), F.sum("pos").alias("n_positive"))
    auc = M.ranking_metrics(M.score_curve(hist, ["column_name"]), ["column_name"]).select("column_name", "roc_auc")
    every = sessions.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    both = F.col("n_positive").between(1, F.col("n_rows") - 1)
    return every.join(sizes, "column_name", "left").join(auc, "column_name", "left").select(
        "column_name", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_rows", "n_positive")),
        F.when(both, F.col("roc_auc")).alias("roc_auc"),
        F.when(both, F.greatest("roc_auc", 1 - F.col("roc_auc"))).alias("separation"))


def target_leakage_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separation of purchases by every export column, prohibited ones included."""
    return column_separation(load_sessions(spark, data_dir), SPEC)


# --- folds -------------------------------------------------------------------

def train_groups(spark: SparkSession, data_dir: str,
                 membership: DataFrame | None = None) -> DataFrame:
    """Train sessions with a declared label: key, group_id, target_label."""
    rows = sessions_with_split(spark, data_dir, membership=membership)
    return rows.where((F.col("split") == "train") & F.col("target_label").isNotNull()).select(
        SPEC.key, "group_id", "target_label")


def left_out_sessions(rows: DataFrame, key: str = SPEC.key) -> DataFrame:
    """The sessions of groups that hold both labels, with the reason."""
    mixed = rows.groupBy("group_id").agg(
        F.countDistinct("target_label").alias("labels")).where("labels > 1")
    return join_large(rows, mixed, "group_id", "left_semi").select(
        key, "group_id", F.lit("group_holds_both_labels").alias("reason"))


def fold_assignment(spark: SparkSession, data_dir: str, on_conflict: str = "raise",
                    membership: DataFrame | None = None) -> DataFrame:
    """Persisted ``(key, fold)`` of the train sessions.

    A group of equal feature rows with both labels cannot be stratified.  It
    stops the job, or with ``on_conflict="drop"`` its sessions get no fold and
    are written, with the reason, to a ``folds_left_out`` table.
    """
    rows = train_groups(spark, data_dir, membership)
    if on_conflict == "drop":
        rows = materialize(rows)
        left_out_sessions(rows).write.parquet(fresh_path(spark, "folds_left_out"))
    return materialize(SP.stratified_group_kfold(rows, SPEC.key, SPEC.folds, SPEC.seed, on_conflict))


def stratified_group_kfold(spark: SparkSession, data_dir: str,
                           on_conflict: str = "drop") -> DataFrame:
    """The fold of every train session, but for those written to ``folds_left_out``."""
    return fold_assignment(spark, data_dir, on_conflict)


def split_view_frame(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(train rows with fold and label, their typed features)."""
    folds = fold_assignment(spark, data_dir, "drop")
    typed, _ = S.typed_frame(load_sessions(spark, data_dir), SPEC)
    view = join_large(folds, typed, SPEC.key)
    return folds, view


def split_view(spark: SparkSession, data_dir: str) -> DataFrame:
    _, view = split_view_frame(spark, data_dir)
    return view.select(SPEC.key, "fold", "label")


def fold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    _, view = split_view_frame(spark, data_dir)
    return SP.fold_counts(view.select("fold", "label"), SPEC.folds)


def fold_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    folds = fold_assignment(spark, data_dir, "drop")
    info = sessions_with_split(spark, data_dir)
    return SP.fold_checks(folds, info, SPEC.key, SPEC.folds)


def approx_group_count(spark: SparkSession, data_dir: str, rsd: float = 0.005) -> DataFrame:
    """Approximate distinct groups and sessions per split side and overall."""
    rows = sessions_with_split(spark, data_dir)
    cube = rows.cube("split").agg(
        F.approx_count_distinct("group_id", rsd).alias("approx_groups"),
        F.approx_count_distinct(SPEC.key, rsd).alias("approx_sessions"),
        F.grouping_id().alias("_g"))
    return cube.select(
        F.when(F.col("_g") == 1, F.lit("all")).otherwise(F.col("split")).alias("split"),
        F.col("approx_groups").cast("long"), F.col("approx_sessions").cast("long"))
