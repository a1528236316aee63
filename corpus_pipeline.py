"""From raw documents to packed training sequences, stage by stage.

``run`` writes every stage's result as Parquet under the shared checkpoint
folder and reads it again for the next one, so each stage can be inspected, and
a lost executor costs at most the stage that was running.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from clickmarts.llm.near_duplicates import one_per_group
from clickmarts.llm.packing import pack_documents
from clickmarts.llm.quality_rules import keep_accepted
from clickmarts.llm.secret_scan import redact_secrets
from clickmarts.llm.source_mixture import repeat_mixed
from clickmarts.session import job_folder


def drop_rejected(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the web quality policy accepts."""
    return keep_accepted(docs, "web-1")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: five-word runs, similarity 0.8."""
    return one_per_group(docs, width=5, percent=80)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by a mark."""
    return redact_secrets(docs, job_folder(spark, "secret_ledger", fresh=True))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents left out, taken or repeated so that sources weigh 3, 1 and 2 in turn."""
    return repeat_mixed(docs, weights=[3, 1, 2])


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of the documents and their places in sequences of 2,048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality_rules", drop_rejected),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", redact),
    ("source_mixture", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = job_folder(spark, f"corpus/{name}", fresh=True)
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
