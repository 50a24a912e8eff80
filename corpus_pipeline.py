"""From raw documents to training sequences, in five stages.

Each stage takes all documents that the one before it kept, and its result
is written to the shared folder before the next begins, so a lost executor
costs at most one stage:

1. documents that don't read as text go;
2. of each group of near copies one stays;
3. documents that hold benchmark items go;
4. personal data is replaced by its kind;
5. the texts are encoded as subword pieces.

``run(spark, tables_dir)`` applies them to the table ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.llm import decontaminate, pii, quality, shingle_join, subwords
from subledger.sources.interim import materialize


def keep_readable(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return quality.good_documents(docs, name="__quality").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return shingle_join.one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return decontaminate.without_benchmark(docs, spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    redacted = pii.redact(docs)
    return redacted.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else redacted


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return subwords.encode(docs, subwords.read_vocabulary(model)).drop("text", "n_chars")


STAGES = [
    ("quality classifier", keep_readable),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", replace_personal_data),
    ("subword encoding", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), f"pipeline-{name.replace(' ', '-').lower()}")
    return docs
