"""Turn raw documents into token ids for language-model training, stage by stage."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm import bpe, decontamination, personal_data, quality, simhash
from corvid.llm.texts import read_documents
from corvid.session import shared_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules of their language and source."""
    return quality.with_quality(docs).filter("quality.kept").drop("quality")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group. Every row counts as a document, repeated ids and rows without one too."""
    shared_dir(spark)
    rows = docs.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    groups = simhash.near_duplicate_groups(rows, id_column="_row")
    return rows.join(groups.filter("_row <> component_id").select("_row"), "_row", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    benchmark = decontamination.read_benchmark(spark, sf_dir)
    return decontamination.with_benchmark_matches(docs, benchmark).filter("size(matches) = 0").drop("matches")


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    found = personal_data.with_personal_data(docs, personal_data.learn_patterns(docs))
    return personal_data.redacted(found).drop("spans").withColumn("n_chars", F.length("text").cast("long"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's token ids, packed as 32-bit integers, and their number."""
    encoded = bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``sf_dir``; each stage's output is a table in the shared folder."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_documents(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
