"""Rules of the append-only experiment log, as violation tables.

Each raw line is parsed strictly into a VARIANT (``try_parse_json``), so the
real JSON type of every field is visible (a ``1`` is not ``"1"``, ``true`` is
not a number).  Every rule is a column predicate; a check returns one row per
violated ``(seq, rule)`` and an empty result means the log is valid.  Ordered
rules (ids, times, stage lifecycle) use windows per log or per experiment,
where every earlier line counts as having happened.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leakproof.functions.text import strip_ws
from leakproof.operators.ordering import previous_in_order
from leakproof.workspace import materialize

FULL_KEYS = sorted([
    "schema_version", "event_id", "timestamp_utc", "experiment_id", "operation", "status",
    "commands", "runtime", "dataset", "leakage_audit", "split", "features", "pipeline",
    "baseline_cv", "calibration", "threshold", "artifacts", "decision",
])
# Stages in lifecycle order and the statuses an event may carry.
OPERATIONS = ["dataset_audit", "baseline", "evaluation", "closeout"]
STATUSES = ["completed", "failed", "pending", "skipped"]
# Result sections each completed operation must carry (others must be null).
RESULT_SECTIONS = ["leakage_audit", "split", "features", "pipeline", "baseline_cv",
                   "calibration", "threshold"]
REQUIRED_SECTIONS = {
    "dataset_audit": ["leakage_audit", "split", "features"],
    "baseline": ["pipeline", "baseline_cv"],
    "evaluation": ["pipeline", "baseline_cv", "calibration", "threshold"],
    "closeout": [],
}
# Decision actions allowed for each status.
ACTIONS = {
    "completed": ["continue", "stop", "change", "freeze"],
    "failed": ["stop", "change"],
    "skipped": ["stop", "change"],
    "pending": ["pending"],
}
# Text that may not stand in for a real value (compared trimmed, lower-case).
PLACEHOLDERS = ["unknown", "pending", "placeholder", "n/a", "none"]
CV_STRATEGIES = ["StratifiedKFold", "StratifiedGroupKFold", "TimeSeriesSplit"]
UNSHUFFLED_STRATEGIES = ["StratifiedGroupKFold", "TimeSeriesSplit"]

UUID4 = r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}\z"
TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z\z"
EXPERIMENT_ID = r"^[A-Za-z0-9][A-Za-z0-9._-]{2,127}\z"
DOTTED_CLASS = r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)+\z"
HEX64 = r"^[0-9a-f]{64}\z"
_BARE_NON_FINITE = r"(?<![A-Za-z0-9_.])-?(NaN|Infinity)(?![A-Za-z0-9_])"
# A JSON string literal (written with possessive loops, so long strings do not
# exhaust the regex engine's stack), and the number literals that may be too
# large for a double: those with an exponent and those of over 308 digits.
_JSON_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_LARGE_NUMBER = r"[0-9]++(?:\.[0-9]++)?[eE][+-]?[0-9]+|[0-9]{309,}"
# The parts of a JSON text: string literals, numbers, and all between them.
_JSON_PART = _JSON_STRING + r"|-?[0-9][0-9.eE+-]*|[^\"0-9-]+"
_INT_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT"]
_NUMBER_TYPE = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL\(.*)\z"


# --- variant accessors --------------------------------------------------------

def _q(path: str) -> str:
    return path.replace("'", "\\'")


def vtype(path: str, col: str = "v") -> Column:
    """JSON type of a field: STRING, BIGINT, DECIMAL(..), DOUBLE, BOOLEAN,
    OBJECT<..>, ARRAY<..>, VOID (JSON null) or SQL null when absent."""
    return F.expr(f"schema_of_variant(variant_get({col}, '{_q(path)}', 'variant'))")


def vstr(path: str, col: str = "v") -> Column:
    """The field's text if it is a JSON string, else null."""
    return F.when(vtype(path, col) == "STRING",
                  F.expr(f"try_variant_get({col}, '{_q(path)}', 'string')"))


def vbool(path: str, col: str = "v") -> Column:
    return F.when(vtype(path, col) == "BOOLEAN",
                  F.expr(f"try_variant_get({col}, '{_q(path)}', 'boolean')"))


def vnum(path: str, col: str = "v") -> Column:
    return F.when(vtype(path, col).rlike(_NUMBER_TYPE),
                  F.expr(f"try_variant_get({col}, '{_q(path)}', 'double')"))


def vint(path: str, col: str = "v") -> Column:
    return F.when(vtype(path, col).isin(_INT_TYPES),
                  F.expr(f"try_variant_get({col}, '{_q(path)}', 'bigint')"))


def is_null_field(path: str, col: str = "v") -> Column:
    """Absent or JSON null."""
    t = vtype(path, col)
    return t.isNull() | (t == "VOID")


def is_object(path: str, col: str = "v") -> Column:
    return F.coalesce(vtype(path, col).startswith("OBJECT"), F.lit(False))


def obj_keys(path: str, col: str = "v") -> Column:
    return F.expr(f"map_keys(try_variant_get({col}, '{_q(path)}', 'map<string,variant>'))")


def closed_object(path: str, keys: list[str], col: str = "v") -> Column:
    """True if the field is an object with exactly ``keys``."""
    have = F.array_sort(obj_keys(path, col))
    want = F.array(*[F.lit(k) for k in sorted(keys)])
    return is_object(path, col) & F.coalesce(have == want, F.lit(False))


def str_array(path: str, col: str = "v") -> Column:
    """The field as array<string> if it is a JSON array of strings (or empty)."""
    t = vtype(path, col)
    ok = t.isin("ARRAY<STRING>", "ARRAY<VOID>")
    return F.when(ok, F.expr(f"try_variant_get({col}, '{_q(path)}', 'array<string>')"))


def good_text(c: Column) -> Column:
    """Non-blank and not a placeholder."""
    t = F.lower(strip_ws(c))
    return c.isNotNull() & (t != "") & ~t.isin(PLACEHOLDERS)


def non_blank(c: Column) -> Column:
    return c.isNotNull() & (F.regexp_replace(c, r"(?U)\s", "") != "")


def good_str_array(arr: Column, nonempty: bool = False) -> Column:
    """Unique, non-blank string items (and at least one if ``nonempty``)."""
    ok = arr.isNotNull() & F.forall(arr, lambda x: non_blank(x)) & \
        (F.size(F.array_distinct(arr)) == F.size(arr))
    if nonempty:
        ok = ok & (F.size(arr) > 0)
    return F.coalesce(ok, F.lit(False))


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, [F.coalesce(c, F.lit(False)) for c in conds])


def _all(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, [F.coalesce(c, F.lit(False)) for c in conds])


# --- parsing ------------------------------------------------------------------

def _single_value(text: str) -> Column:
    """The SQL text ``text`` holds exactly one JSON value, possibly surrounded
    by white space.

    In brackets it must be an array of one item, and with one more item after
    it an array of two.  A stray ``]`` would close both arrays at the same
    place and give them equal lengths."""
    alone, followed = f"concat('[', {text}, ']')", f"concat('[', {text}, ',0]')"
    return F.expr(f"try_parse_json({alone}) IS NOT NULL AND json_array_length({alone}) = 1"
                  f" AND json_array_length({followed}) = 2")


def parse_lines(log: DataFrame) -> DataFrame:
    """Add ``v`` (the parsed value or null) and ``scan_rule``.

    scan_rule is 'blank_line' (empty string), 'invalid_json', 'non_finite'
    (bare NaN or Infinity), 'not_object', or null for a parsed object.  A
    repeated key is allowed; the last value counts.
    """
    log.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    line = F.col("line")
    parsed = F.when(_single_value("line"), F.expr("try_parse_json(line)"))
    finite_fixed = _single_value(f"regexp_replace(line, '{_BARE_NON_FINITE}', '0')")
    out = log.withColumn("v", parsed)
    rule = (
        F.when(line == "", F.lit("blank_line"))
        .when(F.col("v").isNull() & finite_fixed & line.rlike(_BARE_NON_FINITE),
              F.lit("non_finite"))
        .when(F.col("v").isNull(), F.lit("invalid_json"))
        .when(~F.expr("schema_of_variant(v)").startswith("OBJECT"), F.lit("not_object"))
    )
    return out.withColumn("scan_rule", rule)


def scan_violations(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("scan_rule").isNotNull()).select("log_id", "seq", F.col("scan_rule").alias("rule"))


def events(parsed: DataFrame) -> DataFrame:
    """Parsed objects with the envelope fields extracted as typed columns."""
    obj = parsed.where(F.col("scan_rule").isNull())
    return obj.select(
        "log_id", "seq", "line", "v",
        vstr("$.event_id").alias("event_id"),
        vstr("$.timestamp_utc").alias("timestamp_utc"),
        vstr("$.experiment_id").alias("experiment_id"),
        vstr("$.operation").alias("operation"),
        vstr("$.status").alias("status"),
    ).withColumn(
        "ts", F.when(F.col("timestamp_utc").rlike(TIMESTAMP),
                     F.col("timestamp_utc").try_cast("timestamp")))


def _explode_rules(df: DataFrame, rules: list[tuple[str, Column]], keep: list[str]) -> DataFrame:
    arr = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules])
    return df.select(*keep, F.explode(F.filter(arr, lambda r: r.isNotNull())).alias("rule"))


# --- envelope -------------------------------------------------------------------

def envelope_rules() -> list[tuple[str, Column]]:
    keys = F.array_sort(F.array_distinct(F.expr("json_object_keys(line)")))
    status = F.col("status")
    action = vstr("$.decision.action")
    rationale = vstr("$.decision.rationale")
    allowed = reduce(
        lambda acc, kv: acc.when(status == kv[0], action.isin(kv[1])),
        list(ACTIONS.items())[1:],
        F.when(status == list(ACTIONS)[0], action.isin(ACTIONS[list(ACTIONS)[0]])),
    )
    commands = str_array("$.commands")
    runtime_present = ~is_null_field("$.runtime")
    runtime_strings = [vstr(f"$.runtime.{k}") for k in ("python_version", "platform", "executor")]
    packages = F.expr("try_variant_get(v, '$.runtime.packages', 'map<string,variant>')")
    package_texts = F.expr("try_variant_get(v, '$.runtime.packages', 'map<string,string>')")
    packages_ok = is_object("$.runtime.packages") & (F.size(packages) > 0)
    package_text_ok = F.coalesce(F.forall(
        F.map_entries(package_texts), lambda e: good_text(e["key"]) & good_text(e["value"])),
        F.lit(True))
    text_bad = _any([
        ~is_null_field("$.commands") & ~good_str_array(commands),
        ~is_null_field("$.decision") & ~good_text(rationale),
        runtime_present & is_object("$.runtime") & ~_all([good_text(s) for s in runtime_strings]),
        runtime_present & packages_ok & ~package_text_ok,
    ])
    return [
        ("keys", keys != F.array(*[F.lit(k) for k in FULL_KEYS])),
        ("version", ~F.coalesce(vstr("$.schema_version") == "2.0", F.lit(False))),
        ("event_id", ~F.coalesce(F.col("event_id").rlike(UUID4), F.lit(False))),
        ("timestamp", F.col("ts").isNull()),
        ("experiment_id", ~F.coalesce(F.col("experiment_id").rlike(EXPERIMENT_ID), F.lit(False))),
        ("operation", ~F.coalesce(F.col("operation").isin(OPERATIONS), F.lit(False))),
        ("status", ~F.coalesce(status.isin(STATUSES), F.lit(False))),
        ("text", text_bad),
        ("decision", ~closed_object("$.decision", ["action", "rationale"])
         | (status.isin(STATUSES) & ~F.coalesce(allowed, F.lit(False)))
         | ~non_blank(rationale)),
        ("runtime", runtime_present & ~(
            closed_object("$.runtime", ["executor", "packages", "platform", "python_version"])
            & _all([s.isNotNull() for s in runtime_strings]) & packages_ok)),
    ]


def envelope_check(ev: DataFrame) -> DataFrame:
    return _explode_rules(ev, envelope_rules(), ["log_id", "seq", "event_id"])


# --- payload ---------------------------------------------------------------------

def payload_rules() -> list[tuple[str, Column]]:
    status, op = F.col("status"), F.col("operation")
    present = {s: ~is_null_field(f"$.{s}") for s in ["dataset", *RESULT_SECTIONS, "runtime"]}
    commands = str_array("$.commands")
    has_commands = F.coalesce(F.size(commands) > 0, F.lit(False))
    artifacts_nonempty = F.coalesce(
        vtype("$.artifacts").startswith("ARRAY") & (vtype("$.artifacts") != "ARRAY<VOID>"),
        F.lit(False))
    completed = status == "completed"
    not_completed = _any([
        ~completed & _any([present[s] for s in ["dataset", *RESULT_SECTIONS]]),
        ~completed & artifacts_nonempty,
        (status == "failed") & (~has_commands | ~present["runtime"]),
    ])
    missing_required = []
    extra = []
    for operation, required in REQUIRED_SECTIONS.items():
        is_op = completed & (op == operation)
        missing_required += [is_op & ~present[s] for s in required]
        extra += [is_op & present[s] for s in RESULT_SECTIONS if s not in required]
    payload = _any([
        not_completed,
        completed & (~has_commands | ~present["runtime"] | ~present["dataset"]),
        *missing_required, *extra,
    ])
    number_paths = ["$.threshold.value", "$.threshold.metric_value", "$.split.random_state",
                    "$.baseline_cv.cv.folds", "$.baseline_cv.cv.random_state",
                    "$.calibration.cv_folds"]
    bool_number = _any([vtype(p) == "BOOLEAN" for p in number_paths] + [
        F.exists(
            F.expr(f"transform(map_values(try_variant_get(v, '{p}', 'map<string,variant>')),"
                   f" x -> schema_of_variant(x))"),
            lambda t: t == "BOOLEAN")
        for p in ["$.baseline_cv.metrics", "$.calibration.metrics_before",
                  "$.calibration.metrics_after"]
    ])
    # A number literal too large for a double reads as infinite.  Strings are
    # blanked first, so digits inside ids and hashes are never taken for one.
    outside_strings = F.regexp_replace(F.col("line"), _JSON_STRING, '""')
    overflow = F.exists(
        F.regexp_extract_all(outside_strings, F.lit(_LARGE_NUMBER), F.lit(0)),
        lambda n: n.try_cast("double") == float("inf"))
    valid = status.isin(STATUSES) & op.isin(OPERATIONS)
    return [("payload", valid & payload), ("numbers", bool_number | overflow)]


def payload_check(ev: DataFrame) -> DataFrame:
    return _explode_rules(ev, payload_rules(), ["log_id", "seq", "event_id"])


# --- dataset evidence -------------------------------------------------------------

def dataset_rules() -> list[tuple[str, Column]]:
    target = vstr("$.dataset.target.column")
    pos_type = vtype("$.dataset.target.positive_class")
    dataset_ok = _all([
        closed_object("$.dataset", ["fingerprint_sha256", "license", "name", "source", "target"]),
        non_blank(vstr("$.dataset.name")), non_blank(vstr("$.dataset.source")),
        non_blank(vstr("$.dataset.license")),
        vstr("$.dataset.fingerprint_sha256").rlike(HEX64),
        closed_object("$.dataset.target", ["column", "positive_class", "task_type"]),
        non_blank(target),
        vstr("$.dataset.target.task_type") == "binary_classification",
        (pos_type.isin(_INT_TYPES)) | ((pos_type == "STRING")
                                       & non_blank(vstr("$.dataset.target.positive_class"))),
    ])
    prohibited = str_array("$.leakage_audit.prohibited_features")
    leakage_ok = _all([
        closed_object("$.leakage_audit", ["checked", "findings", "methods", "prohibited_features"]),
        vbool("$.leakage_audit.checked") == F.lit(True),
        good_str_array(str_array("$.leakage_audit.methods"), nonempty=True),
        good_str_array(str_array("$.leakage_audit.findings")),
        good_str_array(prohibited, nonempty=True),
        F.array_contains(prohibited, target),
    ])
    strategy = vstr("$.split.strategy")
    random_state_type = vtype("$.split.random_state")
    stratified = vbool("$.split.stratified")
    stratify_by = vstr("$.split.stratify_by")
    train_fp, test_fp = vstr("$.split.train_fingerprint_sha256"), vstr("$.split.test_fingerprint_sha256")
    split_ok = _all([
        closed_object("$.split", ["random_state", "strategy", "stratified", "stratify_by",
                                  "test_fingerprint_sha256", "train_fingerprint_sha256"]),
        strategy.isin("random", "temporal", "group"),
        F.when(strategy == "random", random_state_type.isin(_INT_TYPES))
        .otherwise(random_state_type == "VOID"),
        stratified.isNotNull(),
        F.when(stratified, stratify_by == target).otherwise(vtype("$.split.stratify_by") == "VOID"),
        train_fp.rlike(HEX64), test_fp.rlike(HEX64), train_fp != test_fp,
    ])
    inc, cat = str_array("$.features.included"), str_array("$.features.categorical")
    num, exc = str_array("$.features.numeric"), str_array("$.features.excluded")
    union = F.array_sort(F.array_distinct(F.concat(cat, num)))
    features_ok = _all([
        closed_object("$.features", ["categorical", "excluded", "included", "numeric"]),
        good_str_array(inc, nonempty=True), good_str_array(cat), good_str_array(num),
        good_str_array(exc, nonempty=True),
        ~F.arrays_overlap(cat, num),
        union == F.array_sort(F.array_distinct(inc)),
        ~F.array_contains(inc, target), F.array_contains(exc, target),
    ])
    return [
        ("dataset", ~is_null_field("$.dataset") & ~dataset_ok),
        ("leakage", ~is_null_field("$.leakage_audit") & ~leakage_ok),
        ("split", ~is_null_field("$.split") & ~split_ok),
        ("features", ~is_null_field("$.features") & ~features_ok),
    ]


def dataset_evidence_check(ev: DataFrame) -> DataFrame:
    return _explode_rules(ev, dataset_rules(), ["log_id", "seq", "event_id"])


# --- model evidence -----------------------------------------------------------------

def _finite_metric_map(path: str) -> Column:
    types = F.expr(f"transform(map_values(try_variant_get(v, '{path}', 'map<string,variant>')),"
                   f" x -> schema_of_variant(x))")
    values = F.expr(f"map_values(try_variant_get(v, '{path}', 'map<string,double>'))")
    keys = obj_keys(path)
    return _all([
        is_object(path), F.size(types) > 0,
        F.forall(types, lambda t: t.rlike(_NUMBER_TYPE)),
        F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))),
        F.forall(keys, lambda k: good_text(k)),
    ])


def model_rules() -> list[tuple[str, Column]]:
    steps_t = vtype("$.pipeline.steps")
    steps = F.expr("try_variant_get(v, '$.pipeline.steps', 'array<variant>')")
    # Per-step checks through JSON text of each step (closed keys, name, class, params).
    step_checks = F.expr(
        "forall(try_variant_get(v, '$.pipeline.steps', 'array<variant>'), s -> "
        "array_sort(map_keys(try_variant_get(s, '$', 'map<string,variant>'))) = array('class','name','params') "
        "AND schema_of_variant(variant_get(s, '$.name', 'variant')) = 'STRING' "
        "AND trim(variant_get(s, '$.name', 'string')) <> '' "
        "AND schema_of_variant(variant_get(s, '$.class', 'variant')) = 'STRING' "
        f"AND variant_get(s, '$.class', 'string') rlike '{DOTTED_CLASS.replace(chr(92), chr(92) * 2)}' "
        "AND schema_of_variant(variant_get(s, '$.params', 'variant')) LIKE 'OBJECT%' "
        "AND size(map_keys(try_variant_get(s, '$.params', 'map<string,variant>'))) > 0)")
    names = F.expr("transform(try_variant_get(v, '$.pipeline.steps', 'array<variant>'),"
                   " s -> try_variant_get(s, '$.name', 'string'))")
    last_class = F.expr("try_variant_get(v, '$.pipeline.steps[-1].class', 'string')")
    n_steps = F.size(steps)
    pipeline_ok = _all([
        closed_object("$.pipeline", ["class", "library", "steps"]),
        non_blank(vstr("$.pipeline.library")), non_blank(vstr("$.pipeline.class")),
        steps_t.startswith("ARRAY"), n_steps >= 2, step_checks,
        F.size(F.array_distinct(names)) == n_steps,
    ])
    last_step_class = F.element_at(F.expr(
        "transform(try_variant_get(v, '$.pipeline.steps', 'array<variant>'),"
        " s -> try_variant_get(s, '$.class', 'string'))"), -1)
    strategy = vstr("$.baseline_cv.cv.strategy")
    folds = vint("$.baseline_cv.cv.folds")
    shuffle = vbool("$.baseline_cv.cv.shuffle")
    rs_type = vtype("$.baseline_cv.cv.random_state")
    primary = vstr("$.baseline_cv.primary_metric")
    cv_ok = _all([
        closed_object("$.baseline_cv", ["baseline_model", "cv", "metrics", "primary_metric"]),
        vstr("$.baseline_cv.baseline_model.class") == last_step_class,
        closed_object("$.baseline_cv.cv", ["folds", "random_state", "shuffle", "strategy"]),
        strategy.isin(CV_STRATEGIES), folds.between(2, 20), shuffle.isNotNull(),
        F.when(shuffle, rs_type.isin(_INT_TYPES)).otherwise(rs_type == "VOID"),
        ~(strategy.isin(UNSHUFFLED_STRATEGIES) & shuffle),
        _finite_metric_map("$.baseline_cv.metrics"),
        F.array_contains(obj_keys("$.baseline_cv.metrics"), primary),
    ])
    calibration_ok = _all([
        closed_object("$.calibration", ["cv_folds", "method", "metrics_after", "metrics_before"]),
        vstr("$.calibration.method").isin("sigmoid", "isotonic", "none"),
        vint("$.calibration.cv_folds").between(2, 20),
        _finite_metric_map("$.calibration.metrics_before"),
        _finite_metric_map("$.calibration.metrics_after"),
    ])
    tv = vnum("$.threshold.value")
    mv = vnum("$.threshold.metric_value")
    threshold_ok = _all([
        closed_object("$.threshold", ["metric_name", "metric_value", "objective",
                                      "selection_split", "value"]),
        tv.isNotNull() & ~F.isnan(tv) & (tv >= 0) & (tv <= 1),
        vstr("$.threshold.selection_split").isin("validation", "train_cv_oof"),
        good_text(vstr("$.threshold.objective")), good_text(vstr("$.threshold.metric_name")),
        mv.isNotNull() & ~F.isnan(mv) & (F.abs(mv) != F.lit(float("inf"))),
    ])
    return [
        ("pipeline", ~is_null_field("$.pipeline") & ~pipeline_ok),
        ("cv", ~is_null_field("$.baseline_cv") & ~cv_ok),
        ("calibration", ~is_null_field("$.calibration") & ~calibration_ok),
        ("threshold", ~is_null_field("$.threshold") & ~threshold_ok),
    ]


def model_evidence_check(ev: DataFrame) -> DataFrame:
    return _explode_rules(ev, model_rules(), ["log_id", "seq", "event_id"])


# --- artifacts ------------------------------------------------------------------------

def bad_path(p: Column) -> Column:
    """Not a portable relative path: empty, NUL, backslash, colon, leading '/',
    or an empty, '.' or '..' part."""
    parts = F.split(p, "/", -1)
    return _any([
        p.isNull(), p == "", p.contains("\u0000"), p.contains("\\"), p.contains(":"),
        p.startswith("/"), F.exists(parts, lambda x: x.isin("", ".", "..")),
    ])


def artifacts(ev: DataFrame) -> DataFrame:
    """One row per logged artifact: (log_id, seq, position, path, sha256)."""
    arr = F.expr("try_variant_get(v, '$.artifacts', 'array<variant>')")
    return ev.select("log_id", "seq", "event_id", F.posexplode(arr).alias("position", "a")).select(
        "log_id", "seq", "event_id", F.col("position").cast("int"),
        F.when(F.expr("schema_of_variant(variant_get(a, '$.path', 'variant'))") == "STRING",
               F.expr("try_variant_get(a, '$.path', 'string')")).alias("path"),
        F.when(F.expr("schema_of_variant(variant_get(a, '$.sha256', 'variant'))") == "STRING",
               F.expr("try_variant_get(a, '$.sha256', 'string')")).alias("sha256"),
    )


def artifact_path_check(ev: DataFrame) -> DataFrame:
    arts = artifacts(ev)
    first = Window.partitionBy("log_id", "seq", "path").orderBy("position")
    marked = arts.withColumn("_nth", F.row_number().over(first))
    rules = [
        ("path", bad_path(F.col("path"))),
        ("duplicate_path", F.col("path").isNotNull() & (F.col("_nth") > 1)),
        ("hash", ~F.coalesce(F.col("sha256").rlike(HEX64), F.lit(False))),
    ]
    return _explode_rules(marked, rules, ["log_id", "seq", "event_id", "position", "path"])


# --- order, lifecycle, identity --------------------------------------------------------------

def event_order_check(ev: DataFrame) -> DataFrame:
    """Repeated ids within a log, and times not after the previous valid time."""
    first_use = Window.partitionBy("log_id", "event_id").orderBy("seq")
    dup = ev.where(F.col("event_id").isNotNull()).withColumn("_n", F.row_number().over(first_use)) \
        .where(F.col("_n") > 1).select("log_id", "seq", "event_id", F.lit("duplicate_id").alias("rule"))
    timed = ev.where(F.col("ts").isNotNull()).select("log_id", "seq", "event_id", "ts")
    prev = previous_in_order(timed, ["log_id"], "seq", "ts", "prev_ts")
    late = prev.where(F.col("prev_ts").isNotNull() & (F.col("ts") <= F.col("prev_ts"))).select(
        "log_id", "seq", "event_id", F.lit("time_order").alias("rule"))
    return dup.unionByName(late)


def _stage_rank(c: Column) -> Column:
    expr = None
    for i, op in enumerate(OPERATIONS):
        expr = F.when(c == op, F.lit(i)) if expr is None else expr.when(c == op, F.lit(i))
    return expr


def stage_lifecycle_check(ev: DataFrame) -> DataFrame:
    """Per experiment in seq order: stage order, repeats, pending resolution,
    prerequisites and events after a closed experiment."""
    rows = ev.where(F.col("experiment_id").isNotNull()).select(
        "log_id", "experiment_id", "seq", "event_id", "operation", "status",
        _stage_rank(F.col("operation")).alias("rank"))
    exp = Window.partitionBy("log_id", "experiment_id").orderBy("seq")
    before = exp.rowsBetween(Window.unboundedPreceding, -1)
    same_op = Window.partitionBy("log_id", "experiment_id", "operation").orderBy("seq")
    op, status = F.col("operation"), F.col("status")

    def latest(stage: str) -> Column:
        return F.last(F.when(op == stage, status), ignorenulls=True).over(before)

    w = rows.select(
        "*",
        F.max("rank").over(before).alias("max_rank"),
        F.lag("status").over(exp).alias("prev_status"),
        F.lag("operation").over(exp).alias("prev_op"),
        F.lag("status").over(same_op).alias("prev_same_status"),
        latest("dataset_audit").alias("audit_status"),
        F.max((op == "dataset_audit") & (status == "completed")).over(before).alias("audited"),
        F.max((op == "baseline") & (status == "completed")).over(before).alias("has_baseline"),
        F.max(F.when((op == "closeout") & (status != "pending"), 1).otherwise(0))
        .over(before).alias("closed"),
    )
    audit = F.col("audit_status")
    rules = [
        ("stage_order", F.col("rank") < F.col("max_rank")),
        ("repeat", op.isNotNull() & F.col("prev_same_status").isNotNull()
         & ((F.col("prev_same_status") != "pending") | (status == "pending"))),
        ("unresolved_pending", (F.col("prev_status") == "pending") & (F.col("prev_op") != op)),
        ("prerequisite", _any([
            (op == "baseline") & ~F.coalesce("audited", F.lit(False)),
            (op == "evaluation") & ~F.coalesce("has_baseline", F.lit(False)),
            (op == "closeout") & ~F.coalesce(audit.isin("completed", "failed", "skipped"), F.lit(False)),
            (op == "closeout") & (status == "completed")
            & ~F.coalesce(audit == "completed", F.lit(False)),
        ])),
        ("after_closeout", F.col("closed") == 1),
    ]
    return _explode_rules(w, rules, ["log_id", "experiment_id", "seq", "event_id"])


def _equal_numbers_alike(text: Column) -> Column:
    """JSON text in which equal numbers are written alike: 1, 1.0 and 1e0 as 1."""
    def rewrite(part: Column) -> Column:
        whole = part.try_cast("decimal(38,0)")
        number = part.try_cast("double")
        return F.when(~part.rlike("^-?[0-9]"), part).when(
            whole.cast("double") == number, whole.cast("string")).otherwise(number.cast("string"))

    parts = F.regexp_extract_all(text, F.lit(_JSON_PART), F.lit(0))
    return F.array_join(F.transform(parts, rewrite), "")


def identity_drift_check(ev: DataFrame) -> DataFrame:
    """Completed events whose dataset differs from the experiment's first one.

    Datasets compare as canonical JSON of the parsed value (object keys sorted,
    equal numbers alike, strings never equal to numbers)."""
    rows = ev.where((F.col("status") == "completed") & F.col("experiment_id").isNotNull()
                    & ~is_null_field("$.dataset")).select(
        "log_id", "experiment_id", "seq", "event_id",
        _equal_numbers_alike(F.expr("to_json(variant_get(v, '$.dataset', 'variant'))"))
        .alias("ds"))
    w = Window.partitionBy("log_id", "experiment_id").orderBy("seq")
    marked = rows.withColumn("first_ds", F.first("ds").over(w))
    return marked.where(F.col("ds") != F.col("first_ds")).select(
        "log_id", "experiment_id", "seq", "event_id", F.lit("dataset_changed").alias("rule"))


# --- the whole audit ----------------------------------------------------------------------

def audit(log: DataFrame) -> DataFrame:
    """All violations of the experiment log: (log_id, seq, event_id, rule).

    Every line is parsed once and the parsed lines are checkpointed, since
    each of the nine checks reads them again.
    """
    parsed = materialize(parse_lines(log.select("log_id", "seq", "line")))
    ev = events(parsed)
    scan = scan_violations(parsed).withColumn("event_id", F.lit(None).cast("string"))
    parts = [
        scan.select("log_id", "seq", "event_id", "rule"),
        envelope_check(ev), payload_check(ev), dataset_evidence_check(ev),
        model_evidence_check(ev),
        artifact_path_check(ev).select("log_id", "seq", "event_id", "rule"),
        event_order_check(ev),
        stage_lifecycle_check(ev).select("log_id", "seq", "event_id", "rule"),
        identity_drift_check(ev).select("log_id", "seq", "event_id", "rule"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.dropDuplicates(["log_id", "seq", "rule"])
