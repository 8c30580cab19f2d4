"""From raw documents to token ids: filter, deduplicate, mask, mix and encode.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, data_dir)``
and returns a DataFrame that is stored as Parquet and read again as the next
one's ``docs``.  All but the last return the columns of the documents.
Empty tables pass through; null texts fail the quality rules.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logspark.llm import mixing, piece_tokenizer, quality, secret_scan, simhash
from logspark.llm.common import written
from logspark.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, or whose host does."""
    # The row stays in one column, so that no name of its own can clash with a measure.
    measured = quality.measures(docs.select(F.struct("*").alias("row"), "text", "source")).withColumn("failed", quality.base_failed())
    rates = written(quality.host_rates(written(measured.select("source", "failed"), "failures"), "source", "failed"), "host-rates")
    condemned = rates.filter(F.col("rate") > 0.5).select(F.col("host").alias("source"))
    return measured.filter(~F.col("failed")).join(condemned, "source", "left_anti").select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each class of near-duplicates, keep the document with the smallest id."""
    return simhash.keep_representatives(docs, shingle=4, max_bits=4)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace every secret by its kind."""
    ledger = secret_scan.new_ledger(spark)
    secret_scan.scan(docs, "doc_id", "text", ledger)
    return secret_scan.mask_secrets(docs, ledger, length_col="n_chars")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of the words."""
    return mixing.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document of the mix."""
    return piece_tokenizer.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", keep_one_of_each),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
