"""Help for models fitted on labelled documents: a bounded sample, and schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leakproof.workspace import materialize


def added_schema(docs: DataFrame, added: dict[str, str]) -> T.StructType:
    """The columns of ``docs``, all nullable, and the ``added`` ones by type name."""
    fields = [T.StructField(f.name, f.dataType) for f in docs.schema]
    more = [T.StructField(c, T.DataType.fromDDL(kind)) for c, kind in added.items()]
    return T.StructType(fields + more)


def plain_names(docs: DataFrame, *kept: str) -> DataFrame:
    """``docs`` with numbered columns but for ``text`` and ``kept``: no added name can clash."""
    return docs.toDF(*(c if c in ("text", *kept) else f"c{k}" for k, c in enumerate(docs.columns)))


def labelled_ids(labels: DataFrame, label: str, where: Column | None = None) -> DataFrame:
    """Return ``_id, _label`` of the rows with a ``label``; ``where`` restricts them by ``_id``."""
    rows = labels.select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("_label"))
    return (rows if where is None else rows.where(where)).dropna()


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int,
                    where: Column | None = None) -> DataFrame:
    """Return ``label, text`` of at most ``per_class`` documents of each label.

    The documents are those whose hashed id is smallest, so the sample depends
    on the ids alone.  Only the ids of the sample, bounded by ``per_class``,
    are sent to the tasks that read the documents.
    """
    rows = labelled_ids(labels, label, where)
    chosen = [rows.where(F.col("_label") == y).orderBy(F.xxhash64("_id"), "_id")
              .limit(per_class) for y in (0, 1)]
    picked = chosen[0].unionAll(chosen[1]).groupBy("_id").agg(F.max("_label").alias("_label"))
    texts = docs.select(F.col("doc_id").alias("_doc"), "text")
    return materialize(texts.join(F.broadcast(picked), F.col("_doc") == F.col("_id"))
                       .select(F.col("_label").alias("label"), "text"))
