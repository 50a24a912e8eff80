"""Jobs that apply the operators of this package to whole tables in a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.llm import (byte_pairs, decontaminate, hilbert, licenses, near_vectors, passages, pii, quality, shingle_join, subwords,
                           warc)

SHARDS = 24


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def warc_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages as WARC files and read each back through the index."""
    return warc.archive_round_trip(_table(spark, tables_dir, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their five-word shingles."""
    return shingle_join.shingle_components(_table(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shards with equal row counts along a Hilbert curve over language,
    source and length; equal texts with equal metadata lie side by side."""
    rows = _table(spark, tables_dir, "documents").select(
        "doc_id", "lang", "source", "n_chars", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return hilbert.hilbert_shards(rows, ["lang", "source", "n_chars"], SHARDS, ["text_crc32", "doc_id"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "curve")


def document_pieces(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Piece ids of every document, and whether they decode to its text.
    ``model_path`` defaults to the BPE model in the folder TOKENIZER_DIR."""
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vocabulary = subwords.read_vocabulary(model_path)
    encoded = subwords.encode(_table(spark, tables_dir, "documents").select("doc_id", "text"), vocabulary)
    return subwords.decode(encoded, vocabulary).select(
        "doc_id", F.size("pieces").alias("n_pieces"), F.expr("decoded <=> text").alias("exact"), "pieces")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places where documents hold benchmark items, some words replaced."""
    return decontaminate.benchmark_overlaps(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts of the fixed kinds, a digest
    of their spans, and all spans as kind:start:end."""
    found = pii.find_personal_data(_table(spark, tables_dir, "documents"))
    listed = lambda column: F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.expr(f"cast(size(filter(base, s -> s.kind = '{k}')) as long)").alias(f"n_{k}") for k in pii.PATTERNS]
    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"),
                        listed(F.concat("base", "more")).alias("spans"))


def near_vectors_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of at least 0.93."""
    return near_vectors.vector_components(_table(spark, tables_dir, "embeddings"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of at least 50 words that a document shares with an earlier one."""
    return passages.shared_passages(_table(spark, tables_dir, "documents"))


def readable_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier keeps, with their scores."""
    return quality.good_documents(_table(spark, tables_dir, "documents")).select("doc_id", "quality")


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in all documents, with how much of each is there."""
    return licenses.license_notices(_table(spark, tables_dir, "documents"))


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Byte-pair tokens of every document: their number, and digests of the
    ids and of the text they decode to. ``tokenizer_path`` defaults to the
    byte-level tokenizer in the folder TOKENIZER_DIR."""
    merges = byte_pairs.read_merges(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    documents = _table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    decoded = byte_pairs.decode(byte_pairs.encode(documents, merges).drop("text"), merges)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
