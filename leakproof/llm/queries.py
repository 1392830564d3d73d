"""The text operators with production parameters, applied to whole tables.

Every function takes ``(spark, data_dir)``, reads ``<table>.parquet`` in that
folder and returns one row per document, page or hit.  Texts, spans and files
that an operator makes are reported by digests, so that a result can be
compared without storing the texts twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakproof.llm.bpe import encode_and_decode
from leakproof.llm.filter_audit import audit_filters
from leakproof.llm.html_text import extract_main_text
from leakproof.llm.line_dedup import drop_shared_lines
from leakproof.llm.near_copies import near_copy_components
from leakproof.llm.packing import pack_documents
from leakproof.llm.sharding import shard_by_bytes
from leakproof.llm.simhash import simhash_components
from leakproof.llm.token_files import read_token_files, write_token_files
from leakproof.llm.topk import top_inner_products
from leakproof.llm.toxicity import learn_lexicon, score_toxicity
from leakproof.workspace import fresh_path, read_table


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer definition in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's shingle count and the group of near copies it belongs to."""
    return near_copy_components(read_table(spark, data_dir, "documents"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines dropped per document, and the checksum of the text that stays."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    text = F.coalesce("text", F.lit("")).cast("binary")
    return drop_shared_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(text, 256).alias("kept_sha256"))


def token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as range-coded token files, and describe what they hold."""
    path = fresh_path(spark, "token_files")
    write_token_files(read_table(spark, data_dir, "documents"), path,
                      tokenizer_file("word_bpe_49k.json", tokenizer_dir), end_id=1)
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def bpe_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count, and checksums of the ids and of the text decoded from them."""
    coded = encode_and_decode(read_table(spark, data_dir, "documents"),
                              tokenizer_file("word_bpe_49k.json", tokenizer_dir))
    ids = F.concat_ws(" ", F.col("ids").cast("array<string>"))
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in sequences of at most 1,024 tokens: one row per piece."""
    return pack_documents(read_table(spark, data_dir, "documents"),
                          tokenizer_file("byte_bpe_50k.json", tokenizer_dir), end_id=2)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score per document; a third of the ids is never learned from."""
    docs = read_table(spark, data_dir, "documents")
    held_out = lambda c: F.crc32(F.coalesce(F.col(c).cast("string"), F.lit("")).cast("binary")) % 3 == 1
    lexicon = learn_lexicon(docs, read_table(spark, data_dir, "labels"), ~held_out("_id"))
    return score_toxicity(docs, lexicon).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def byte_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen contiguous shards of near-equal size, and each document's place."""
    return shard_by_bytes(read_table(spark, data_dir, "documents"), 16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 largest integer inner products of every twentieth vector."""
    return top_inner_products(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def filter_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five text filters removes at each step of every order."""
    return audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near-equal ones it belongs to."""
    return simhash_components(read_table(spark, data_dir, "documents"))
