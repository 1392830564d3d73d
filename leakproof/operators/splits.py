"""Exact, group-safe, stratified holdout splits and cross-validation folds.

Both splitters work on the *group table*: one row per feature group with its
label, size and a seeded SHA-256 order key.  Only the ``(label, size, count)``
histogram reaches the driver (it has O(sqrt(rows)) entries); the driver turns
it into per-size quotas, and every group learns its place from its rank among
groups of the same label and size, computed with the bucketed running sum.
No group is ever collected, and no step runs in a single task.
"""

from __future__ import annotations

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakproof.functions.frames import count_if, join_large
from leakproof.operators.cumulative import BUCKET, hash_prefix_bucket, running_sum
from leakproof.workspace import materialize


class SplitError(ValueError):
    """The split cannot be made (mixed-label groups or no exact subset)."""


def group_table(rows: DataFrame, key: str, seed: int, on_conflict: str = "raise") -> DataFrame:
    """One row per feature group of labelled rows: label, size, order key ``h``.

    ``rows`` holds ``key``, ``group_id`` and a non-null ``target_label``.  A
    group carrying both labels raises, or with ``on_conflict="drop"`` is left out.
    """
    groups = rows.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("size"),
        count_if(F.col("target_label")).alias("n_pos"),
    )
    mixed = (F.col("n_pos") > 0) & (F.col("n_pos") < F.col("size"))
    if on_conflict == "raise":
        bad = groups.where(mixed).limit(1).collect()
        if bad:
            raise SplitError(f"feature group {bad[0]['group_id']} holds both labels")
    elif on_conflict != "drop":
        raise ValueError("on_conflict must be 'raise' or 'drop'")
    label = F.col("n_pos") > 0
    return groups.where(~mixed).select(
        "group_id",
        label.alias("target_label"),
        F.col("size").cast("long").alias("size"),
        F.sha2(F.concat_ws("|", F.lit(str(seed)), label.cast("string"), F.col("group_id")), 256)
        .alias("h"),
    )


def size_histogram(groups: DataFrame) -> dict[bool, dict[int, int]]:
    """``{label: {size: number of groups}}``, a small table for the driver."""
    hist: dict[bool, dict[int, int]] = defaultdict(dict)
    for r in groups.groupBy("target_label", "size").count().collect():
        hist[bool(r["target_label"])][int(r["size"])] = int(r["count"])
    return hist


def rank_within_size(groups: DataFrame) -> DataFrame:
    """0-based rank of each group among groups of its label and size, by ``h``."""
    ranked = running_sum(
        groups.withColumn("_one", F.lit(1)).withColumn(BUCKET, hash_prefix_bucket("h")),
        ["target_label", "size"], ["h", "group_id"], ["_one"], inclusive=False,
    )
    return ranked.select("group_id", "target_label", "size", "h",
                         F.col("cum__one").cast("long").alias("rank"))


def round_half_even(x: float) -> int:
    return int(round(x))


def _subset_counts(hist: dict[int, int], target: int) -> dict[int, int] | None:
    """Bounded subset-sum on a size histogram: how many groups of each size
    add up to exactly ``target``; None if impossible."""
    items: list[tuple[int, int]] = []
    for size, count in sorted(hist.items()):
        k = 1
        while count > 0:
            take = min(k, count)
            items.append((size, take))
            count -= take
            k *= 2
    mask = (1 << (target + 1)) - 1
    reach = [1]
    for size, take in items:
        reach.append((reach[-1] | (reach[-1] << (size * take))) & mask)
    if not (reach[-1] >> target) & 1:
        return None
    chosen: dict[int, int] = defaultdict(int)
    t = target
    for i in range(len(items) - 1, -1, -1):
        if (reach[i] >> t) & 1:
            continue
        size, take = items[i]
        chosen[size] += take
        t -= size * take
    return dict(chosen)


def holdout_quotas(hist: dict[int, int], target: int, fraction: float) -> dict[int, int]:
    """Groups of each size to put on the test side, totalling ``target`` rows.

    First each size above one gives ``floor(fraction * count)`` groups and
    single-row groups fill the rest; if that is not possible, an exact
    bounded subset-sum over the histogram decides.  Raises if no subset exists.
    """
    quotas = {s: int(c * fraction) for s, c in hist.items() if s > 1}
    rest = target - sum(s * m for s, m in quotas.items())
    if 0 <= rest <= hist.get(1, 0):
        quotas[1] = rest
        return quotas
    exact = _subset_counts(hist, target)
    if exact is None:
        raise SplitError(f"no set of whole groups holds exactly {target} rows")
    return exact


def stratified_group_holdout(rows: DataFrame, key: str, fraction: float, seed: int,
                             on_conflict: str = "raise") -> DataFrame:
    """``(key, split)`` with test holding exactly round-half-even(fraction x rows)
    of each label, whole groups only, deterministic for a seed."""
    # The group table feeds the histogram and the ranking: build it once.
    groups = materialize(group_table(rows, key, seed, on_conflict))
    hist = size_histogram(groups)
    spark = rows.sparkSession
    quota_rows = []
    for label, by_size in hist.items():
        n = sum(s * c for s, c in by_size.items())
        target = round_half_even(fraction * n)
        for size, m in holdout_quotas(by_size, target, fraction).items():
            quota_rows.append((label, size, m))
    quotas = spark.createDataFrame(quota_rows, "target_label boolean, size long, quota long")
    ranked = rank_within_size(groups)
    # The quota table has one row per (label, size): bounded by the histogram.
    sides = ranked.join(F.broadcast(quotas), ["target_label", "size"], "left").select(
        "group_id",
        F.when(F.col("rank") < F.coalesce(F.col("quota"), F.lit(0)), F.lit("test"))
        .otherwise(F.lit("train")).alias("split"),
    )
    kept = join_large(rows, sides, "group_id")
    return kept.select(key, "split")


def fold_quotas(hist: dict[bool, dict[int, int]], k: int) -> list[tuple[bool, int, int, int, int]]:
    """Greedy balanced placement computed from the histogram.

    Labels ascending and sizes descending, each group goes to the fold with the
    fewest rows of its label, then fewest rows in total.  For groups of one
    label and size this merges k arithmetic progressions of fold loads, so the
    number each fold receives follows in closed form.  Returns
    ``(label, size, fold, lo, hi)``: ranks ``lo <= r < hi`` of that block go to
    ``fold``.
    """
    total = [0] * k
    out = []
    for label in sorted(hist):
        own = [0] * k
        for size in sorted(hist[label], reverse=True):
            count = hist[label][size]
            other = [total[j] - own[j] for j in range(k)]
            got = _place_equal_items(own, other, size, count)
            lo = 0
            for j in range(k):
                if got[j]:
                    out.append((label, size, j, lo, lo + got[j]))
                    lo += got[j]
                own[j] += got[j] * size
                total[j] += got[j] * size
    return out


def _place_equal_items(load: list[int], other: list[int], size: int, count: int) -> list[int]:
    """How many of ``count`` items of ``size`` each fold takes when each item
    goes to the fold with the smallest (load, load + other, index)."""
    k = len(load)

    def taken_below(v: int) -> int:  # items whose key value is < v
        return sum(max(0, -(-(v - load[j]) // size)) for j in range(k) if v > load[j])

    lo, hi = min(load), min(load) + size * count + size
    while lo < hi:  # smallest v with taken_below(v + 1) >= count
        mid = (lo + hi) // 2
        if taken_below(mid + 1) >= count:
            hi = mid
        else:
            lo = mid + 1
    v = lo
    got = [max(0, -(-(v - load[j]) // size)) if v > load[j] else 0 for j in range(k)]
    rest = count - sum(got)
    at_v = sorted((other[j], j) for j in range(k) if v >= load[j] and (v - load[j]) % size == 0)
    for _, j in at_v[:rest]:
        got[j] += 1
    return got


def stratified_group_kfold(rows: DataFrame, key: str, k: int, seed: int,
                           on_conflict: str = "raise") -> DataFrame:
    """``(key, fold)`` whose per-fold class counts equal greedy placement's."""
    groups = materialize(group_table(rows, key, seed, on_conflict))
    ranges = fold_quotas(size_histogram(groups), k)
    spark = rows.sparkSession
    table = spark.createDataFrame(
        ranges, "target_label boolean, size long, fold int, lo long, hi long")
    ranked = rank_within_size(groups)
    # One range row per (label, size, fold): at most k times the histogram.
    placed = ranked.join(
        F.broadcast(table),
        (ranked["target_label"] == table["target_label"]) & (ranked["size"] == table["size"])
        & (ranked["rank"] >= table["lo"]) & (ranked["rank"] < table["hi"]),
        "inner",
    ).select("group_id", "fold")
    return join_large(rows, placed, "group_id").select(key, "fold")


def fold_counts(assigned: DataFrame, k: int) -> DataFrame:
    """Rows per fold 0..k-1 and class, empty folds included."""
    folds = assigned.sparkSession.range(k).select(F.col("id").cast("int").alias("fold"))
    per = assigned.groupBy("fold").agg(
        F.count(F.lit(1)).alias("n_rows"),
        count_if(F.col("label")).alias("n_positive"),
        count_if(~F.col("label")).alias("n_negative"),
    )
    out = folds.join(per, "fold", "left")
    return out.select(
        "fold",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("n_rows", "n_positive", "n_negative")],
    ).withColumn(
        "positive_rate",
        F.when(F.col("n_rows") > 0, F.col("n_positive") / F.col("n_rows")))


def fold_checks(assignment: DataFrame, sessions: DataFrame, key: str, k: int) -> DataFrame:
    """Validate a fold assignment; one row per check with value and ok.

    ``sessions`` holds ``key``, ``split``, ``group_id`` and ``target_label`` of
    every session; train sessions with a label are the ones that need a fold.
    """
    spark = assignment.sparkSession
    # Both inputs feed every check: compute each once, then run the checks
    # as concurrent jobs.
    sessions = materialize(sessions.select(key, "split", "group_id", "target_label"))
    assignment = materialize(assignment.select(key, "fold"))
    train = sessions.where((F.col("split") == "train") & F.col("target_label").isNotNull())
    per_key = assignment.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.min("fold").alias("fold"))
    info = join_large(assignment, sessions, key, "left")
    labelled = info.where(F.col("target_label").isNotNull()).select(
        "fold", F.col("target_label").alias("label"))
    jobs = {
        "unassigned": lambda: join_large(train, per_key, key, "left_anti").count(),
        "repeated": lambda: per_key.where(F.col("n") > 1).count(),
        "out_of_range": lambda: assignment.where(
            (F.col("fold") < 0) | (F.col("fold") >= k)).count(),
        "test_rows": lambda: info.where(F.coalesce(F.col("split"), F.lit("")) != "train")
        .select(key).distinct().count(),
        "crossing": lambda: info.groupBy("group_id").agg(F.countDistinct("fold").alias("nf"))
        .where(F.col("nf") > 1).count(),
        "counts": lambda: fold_counts(
            labelled.where((F.col("fold") >= 0) & (F.col("fold") < k)), k).collect(),
    }
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = {name: pool.submit(job) for name, job in jobs.items()}
        got = {name: f.result() for name, f in futures.items()}
    unassigned, repeated, out_of_range = got["unassigned"], got["repeated"], got["out_of_range"]
    test_rows, crossing, counts = got["test_rows"], got["crossing"], got["counts"]
    empty = sum(1 for r in counts if r["n_rows"] == 0)
    one_class = sum(1 for r in counts if r["n_positive"] == 0 or r["n_negative"] == 0)
    spread = max(
        max(r["n_positive"] for r in counts) - min(r["n_positive"] for r in counts),
        max(r["n_negative"] for r in counts) - min(r["n_negative"] for r in counts),
    ) if counts else 0
    checks = [
        ("unassigned", unassigned, unassigned == 0),
        ("repeated", repeated, repeated == 0),
        ("out_of_range", out_of_range, out_of_range == 0),
        ("empty_fold", empty, empty == 0),
        ("one_class_fold", one_class, one_class == 0),
        ("crossing_group", crossing, crossing == 0),
        ("test_rows", test_rows, test_rows == 0),
        ("class_spread", spread, spread <= 1),
    ]
    return spark.createDataFrame(checks, "check string, value long, ok boolean")


def split_sizes(sides: Sequence[tuple[str, int]]) -> dict[str, int]:
    return dict(sides)
