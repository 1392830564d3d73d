"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)``, works on all that the stage before
it kept, and returns a DataFrame.  All but the last return the columns of
``documents``.  ``run`` writes each result as Parquet and reads it back, so a
stage never recomputes an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakproof.llm.labelled import plain_names
from leakproof.llm.line_dedup import drop_shared_lines
from leakproof.llm.near_copies import near_copy_components
from leakproof.llm.packing import pack_documents
from leakproof.llm.quality import keep_good, learn_quality
from leakproof.llm.queries import tokenizer_file
from leakproof.llm.toxicity import drop_toxic, learn_lexicon
from leakproof.workspace import fresh_path, read_table


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity lexicon does not reject."""
    return drop_toxic(docs, learn_lexicon(docs, read_table(spark, data_dir, "labels")))


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the base rules and read like trusted text."""
    return keep_good(docs, learn_quality(docs, read_table(spark, data_dir, "labels")))


def drop_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that several of them share."""
    rows = plain_names(docs, "doc_id")
    return drop_shared_lines(rows).select(
        *(F.char_length("text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else F.col(own).alias(c)
          for own, c in zip(rows.columns, docs.columns)))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: the first in the table.

    Rows are told apart by their place in the stored table, so that of repeated
    rows only one stays too.
    """
    rows = plain_names(docs).withColumn("_row", F.monotonically_increasing_id())
    groups = near_copy_components(rows.select(F.col("_row").alias("doc_id"), "text"))
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_first"))
    return rows.join(first, F.col("_row") == F.col("_first"), "left_semi").drop("_row").toDF(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=2)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("quality", drop_low_quality),
    ("line dedup", drop_lines),
    ("near copies", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, name.replace(" ", "_"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
