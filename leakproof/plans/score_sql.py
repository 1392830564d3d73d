"""Plain SQL statements of the score metrics, for DuckDB over the same tables.

They state each result with ordinary window functions and pairwise counts,
independently of the Spark plans, and the tests compare the two.  Each
statement reads views named like the tables (``scored_rows``, ...).
"""

_CLEAN = """
WITH d AS (SELECT DISTINCT run_id, model, split, fold, session_id, label, score FROM scored_rows),
clean AS (
  SELECT * FROM d
  WHERE label IS NOT NULL AND score IS NOT NULL AND NOT isnan(score) AND NOT isinf(score)
)"""

CONFUSION_MATRIX_SQL = """
WITH d AS (SELECT DISTINCT run_id, model, split, fold, session_id, label, score FROM scored_rows),
f AS (
  SELECT *, (label IS NOT NULL AND score IS NOT NULL AND NOT isnan(score) AND NOT isinf(score)) AS ok
  FROM d
)
SELECT run_id, model, split,
  count(*) FILTER (WHERE ok AND NOT label AND score < 0.5)::BIGINT AS tn,
  count(*) FILTER (WHERE ok AND NOT label AND score >= 0.5)::BIGINT AS fp,
  count(*) FILTER (WHERE ok AND label AND score < 0.5)::BIGINT AS fn,
  count(*) FILTER (WHERE ok AND label AND score >= 0.5)::BIGINT AS tp,
  count(*) FILTER (WHERE NOT ok)::BIGINT AS n_dropped
FROM f GROUP BY run_id, model, split
"""

THRESHOLD_METRICS_SQL = _CLEAN + """,
c AS (
  SELECT run_id, model, split,
    count(*) FILTER (WHERE NOT label AND score < 0.5) AS tn,
    count(*) FILTER (WHERE NOT label AND score >= 0.5) AS fp,
    count(*) FILTER (WHERE label AND score < 0.5) AS fn,
    count(*) FILTER (WHERE label AND score >= 0.5) AS tp
  FROM clean GROUP BY run_id, model, split
)
SELECT run_id, model, split,
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
  CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1,
  CASE WHEN 4 * (tp + fn) + tp + fp = 0 THEN 0.0 ELSE 5 * tp / (4 * (tp + fn) + tp + fp) END AS f2,
  CASE WHEN tp + fn > 0 AND tn + fp > 0 THEN (tp / (tp + fn) + tn / (tn + fp)) / 2
       WHEN tp + fn > 0 THEN tp / (tp + fn)
       WHEN tn + fp > 0 THEN tn / (tn + fp) END AS balanced_accuracy,
  (tp + fp)::BIGINT AS n_flagged,
  (tp + fp) / (tp + fp + tn + fn) AS flag_rate
FROM c
"""

_CURVE = _CLEAN + """,
s AS (
  SELECT run_id, model, split, score,
    count(*) FILTER (WHERE label) AS pos, count(*) FILTER (WHERE NOT label) AS neg
  FROM clean GROUP BY run_id, model, split, score
),
curve AS (
  SELECT *,
    sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
    sum(pos) OVER (PARTITION BY run_id, model, split) AS p,
    sum(neg) OVER (PARTITION BY run_id, model, split) AS n
  FROM s
  WINDOW w AS (PARTITION BY run_id, model, split ORDER BY score DESC
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)"""

AVERAGE_PRECISION_SQL = _CURVE + """
SELECT run_id, model, split, max(p)::BIGINT AS n_positive,
  CASE WHEN max(p) > 0 THEN sum(pos * tp / (tp + fp)) / max(p) END AS average_precision
FROM curve GROUP BY run_id, model, split
"""

# ROC-AUC as an explicit pairwise count over distinct scores.
ROC_AUC_SQL = _CLEAN + """,
s AS (
  SELECT run_id, model, split, score,
    count(*) FILTER (WHERE label) AS pos, count(*) FILTER (WHERE NOT label) AS neg
  FROM clean GROUP BY run_id, model, split, score
),
t AS (
  SELECT run_id, model, split, sum(pos) AS p, sum(neg) AS n FROM s GROUP BY run_id, model, split
),
pairs AS (
  SELECT a.run_id, a.model, a.split,
    sum(CASE WHEN a.score > b.score THEN a.pos * b.neg
             WHEN a.score = b.score THEN 0.5 * a.pos * b.neg ELSE 0 END) AS wins
  FROM s a JOIN s b USING (run_id, model, split)
  GROUP BY a.run_id, a.model, a.split
)
SELECT run_id, model, split, t.p::BIGINT AS n_positive, t.n::BIGINT AS n_negative,
  CASE WHEN t.p > 0 AND t.n > 0 THEN wins / (t.p * t.n) END AS roc_auc
FROM t JOIN pairs USING (run_id, model, split)
"""

THRESHOLD_TABLE_SQL = _CURVE + """
SELECT run_id, model, split, score AS threshold,
  (n - fp)::BIGINT AS tn, fp::BIGINT AS fp, (p - tp)::BIGINT AS fn, tp::BIGINT AS tp,
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
  CASE WHEN p = 0 THEN 0.0 ELSE tp / p END AS recall,
  CASE WHEN tp + p + fp = 0 THEN 0.0 ELSE 2 * tp / (tp + p + fp) END AS f1,
  CASE WHEN 4 * p + tp + fp = 0 THEN 0.0 ELSE 5 * tp / (4 * p + tp + fp) END AS f2,
  CASE WHEN p > 0 AND n > 0 THEN (tp / p + (n - fp) / n) / 2
       WHEN p > 0 THEN tp / p WHEN n > 0 THEN (n - fp) / n END AS balanced_accuracy,
  (tp + fp)::BIGINT AS n_flagged,
  (tp + fp) / (p + n) AS flag_rate
FROM curve
"""

BEST_FBETA_THRESHOLD_SQL = _CURVE + """,
half AS (
  SELECT run_id, model, split, 0.5 AS score,
    count(*) FILTER (WHERE label AND score >= 0.5) AS tp,
    count(*) FILTER (WHERE NOT label AND score >= 0.5) AS fp,
    count(*) FILTER (WHERE label) AS p, count(*) FILTER (WHERE NOT label) AS n
  FROM clean GROUP BY run_id, model, split
),
cands AS (
  SELECT run_id, model, split, score, tp, fp, p, n FROM curve
  UNION ALL SELECT run_id, model, split, score, tp, fp, p, n FROM half
),
r AS (
  SELECT *,
    CASE WHEN 4 * p + tp + fp = 0 THEN 0.0 ELSE 5 * tp / (4 * p + tp + fp) END AS f2,
    CASE WHEN p = 0 THEN 0.0 ELSE tp / p END AS recall,
    CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision
  FROM cands
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, model, split
    ORDER BY f2 DESC, recall DESC, precision DESC, score DESC) AS rn
  FROM r
)
SELECT run_id, model, split, score AS threshold, (n - fp)::BIGINT AS tn, fp::BIGINT AS fp,
  (p - tp)::BIGINT AS fn, tp::BIGINT AS tp, precision, recall, f2
FROM ranked WHERE rn = 1
"""

RECALL_CONSTRAINED_POINTS_SQL = _CURVE + """,
r AS (
  SELECT *,
    CASE WHEN p = 0 THEN 0.0 ELSE tp / p END AS recall,
    CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
    CASE WHEN 4 * p + tp + fp = 0 THEN 0.0 ELSE 5 * tp / (4 * p + tp + fp) END AS f2
  FROM curve
),
floors AS (SELECT unnest([0.5, 0.6, 0.7]) AS recall_floor),
sets AS (SELECT DISTINCT run_id, model, split FROM curve),
q AS (
  SELECT r.*, f.recall_floor,
    row_number() OVER (PARTITION BY run_id, model, split, f.recall_floor
                       ORDER BY precision DESC, score DESC) AS rn
  FROM r JOIN floors f ON r.recall >= f.recall_floor
)
SELECT s.run_id, s.model, s.split, f.recall_floor::DOUBLE AS recall_floor,
  q.score AS threshold, (q.n - q.fp)::BIGINT AS tn, q.fp::BIGINT AS fp,
  (q.p - q.tp)::BIGINT AS fn, q.tp::BIGINT AS tp, q.precision, q.recall, q.f2
FROM sets s CROSS JOIN floors f
LEFT JOIN q ON q.run_id = s.run_id AND q.model = s.model AND q.split = s.split
  AND q.recall_floor = f.recall_floor AND q.rn = 1
"""

FOLD_METRICS_FROM_SCORES_SQL = _CLEAN + """,
o AS (SELECT * FROM clean WHERE split = 'train_cv_oof' AND fold IS NOT NULL),
s AS (
  SELECT run_id, model, fold, score,
    count(*) FILTER (WHERE label) AS pos, count(*) FILTER (WHERE NOT label) AS neg
  FROM o GROUP BY run_id, model, fold, score
),
curve AS (
  SELECT *,
    sum(pos) OVER (PARTITION BY run_id, model, fold ORDER BY score DESC
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
    sum(neg) OVER (PARTITION BY run_id, model, fold ORDER BY score DESC
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp,
    sum(pos) OVER (PARTITION BY run_id, model, fold) AS p,
    sum(neg) OVER (PARTITION BY run_id, model, fold) AS n
  FROM s
),
rk AS (
  SELECT run_id, model, fold, max(p) AS p, max(n) AS n,
    CASE WHEN max(p) > 0 THEN sum(pos * tp / (tp + fp)) / max(p) END AS average_precision,
    CASE WHEN max(p) > 0 AND max(n) > 0
         THEN sum(neg * (tp - pos / 2.0)) / (max(p) * max(n)) END AS roc_auc
  FROM curve GROUP BY run_id, model, fold
),
ba AS (
  SELECT run_id, model, fold,
    count(*) FILTER (WHERE label AND score > 0.5) AS tp,
    count(*) FILTER (WHERE NOT label AND score <= 0.5) AS tn,
    count(*) FILTER (WHERE label) AS p, count(*) FILTER (WHERE NOT label) AS n
  FROM o GROUP BY run_id, model, fold
)
SELECT run_id, model, fold, (ba.p + ba.n)::BIGINT AS n_rows, ba.p::BIGINT AS n_positive,
  average_precision, roc_auc,
  CASE WHEN ba.p > 0 AND ba.n > 0 THEN (ba.tp / ba.p + ba.tn / ba.n) / 2
       WHEN ba.p > 0 THEN ba.tp / ba.p WHEN ba.n > 0 THEN ba.tn / ba.n END AS balanced_accuracy
FROM ba JOIN rk USING (run_id, model, fold)
"""

CV_SUMMARY_SQL = """
WITH fm AS (""" + FOLD_METRICS_FROM_SCORES_SQL + """),
long AS (
  SELECT run_id, model, 'average_precision' AS metric, average_precision AS v FROM fm
  UNION ALL SELECT run_id, model, 'roc_auc', roc_auc FROM fm
  UNION ALL SELECT run_id, model, 'balanced_accuracy', balanced_accuracy FROM fm
)
SELECT run_id, model, metric, count(v)::BIGINT AS n_folds, avg(v) AS mean, stddev_pop(v) AS std
FROM long GROUP BY run_id, model, metric
"""

MODEL_SELECTION_GATE_SQL = """
WITH cs AS (""" + CV_SUMMARY_SQL + """),
ap AS (SELECT run_id, model, mean FROM cs WHERE metric = 'average_precision'),
inc AS (SELECT run_id, mean AS incumbent_ap FROM ap
        WHERE model = 'logistic_regression' AND mean IS NOT NULL)
SELECT ap.run_id, ap.model, ap.mean AS challenger_ap, inc.incumbent_ap,
  CASE WHEN ap.mean IS NULL THEN NULL ELSE ap.mean >= inc.incumbent_ap + 0.01 END AS accepted
FROM ap JOIN inc USING (run_id) WHERE ap.model <> 'logistic_regression'
"""

SCORE_VALIDITY_CHECK_SQL = """
WITH c AS (
  SELECT run_id, model, split, fold, session_id, label, score, count(*) AS n_copies
  FROM scored_rows GROUP BY ALL
),
r AS (
  SELECT *, unnest([
    CASE WHEN label IS NULL THEN 'null_label' END,
    CASE WHEN score IS NULL THEN 'null_score' END,
    CASE WHEN isnan(score) THEN 'nan_score' END,
    CASE WHEN isinf(score) THEN 'infinite_score' END,
    CASE WHEN NOT isnan(score) AND NOT isinf(score) AND (score < 0 OR score > 1) THEN 'out_of_range' END,
    CASE WHEN n_copies > 1 THEN 'repeated_row' END,
    CASE WHEN (split = 'train_cv_oof' AND (fold IS NULL OR fold < 0 OR fold > 4))
           OR (split = 'test' AND fold IS NOT NULL) THEN 'fold_mismatch' END
  ]) AS reason FROM c
)
SELECT run_id, model, split, session_id, reason, n_copies::BIGINT AS n_copies
FROM r WHERE reason IS NOT NULL
"""
