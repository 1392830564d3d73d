"""Leakage-safe evaluation of binary classifiers on large tables, as Spark jobs.

The package audits a labelled table, freezes exact group-safe holdout splits and
cross-validation folds, fits preprocessing and models inside each fold, computes
ranking, slice and threshold metrics, and checks experiment logs and file
manifests.  Every operator is a function from DataFrames to DataFrames; the
``plans`` modules wire them into jobs that read a folder of Parquet tables.
"""

from leakproof.spec import SESSION_SPEC, TableSpec

__all__ = ["SESSION_SPEC", "TableSpec"]
