"""Prepare a training corpus from the documents table, stage by stage.

Each stage takes the documents that the one before it kept and changes, drops
or repeats them; the last one turns them into token ids. Every stage is stored
as Parquet before the next one reads it, so a lost executor costs no more than
the tasks of the current stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm import mixing, pieces, quality, secrets, simhash
from matchlake.llm.common import remainder, stored
from matchlake.llm.queries import cyclic_targets


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that a classifier fitted on two thirds of the labels rejects."""
    labels = spark.read.parquet(f"{root}/labels.parquet")
    return quality.keep_good(docs, quality.fit(docs, labels.where(remainder(F.col("doc_id"), 3) != 1)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group linked by fingerprints of three-word shingles, at most three bits apart."""
    return simhash.keep_one(docs, shingle=3, bits=3)


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace credentials in the texts; all documents stay, and their length follows the new text."""
    return docs.withColumn("text", secrets.redacted(docs["text"])).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks; a repeated document gives repeated rows."""
    return mixing.mixed(docs, F.array("source"), cyclic_targets)


def encode_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """SentencePiece ids of every document of the mix."""
    return pieces.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mix", mix_sources),
    ("encode", encode_documents),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table below ``root`` and return the last one's stored rows."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"pipeline-{name}")
    return docs
