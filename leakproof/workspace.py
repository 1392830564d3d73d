"""Where jobs keep intermediate and output tables.

Jobs that persist a result (a frozen membership, an audit report, out-of-fold
scores) write it under the shared folder the cluster names in
``spark.checkpoint.dir``.  Each write goes to a fresh sub-folder, so a frozen
table is never overwritten.  Reused intermediates are cut from their lineage
with ``DataFrame.checkpoint`` so that a lost executor does not force a replay
of the whole plan.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    The folder comes from the session (``spark.checkpoint.dir`` or a folder
    set on the context).  Only a single-machine ``local`` session without one
    gets a fresh folder of its own, since there every executor shares the
    machine; a cluster session without a shared folder is an error.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root and spark.sparkContext.master.startswith("local"):
            root = tempfile.mkdtemp(prefix="leakproof-ck-")
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs need a shared folder for "
            "frozen tables and checkpoints"
        )
    return root


def fresh_path(spark: SparkSession, job: str) -> str:
    """A new, unused folder under the checkpoint root for one job's output."""
    return f"{checkpoint_root(spark).rstrip('/')}/leakproof/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage (reliable checkpoint)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of ``<name>.parquet`` tables."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
