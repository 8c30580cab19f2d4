"""The corpus operators applied to the tables of a data folder.

Every function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logspark.llm import embeddings, language_model, line_runs, mixing, piece_tokenizer, quality, secret_scan, sharding, simhash, token_alignment, token_files, warc
from logspark.llm.common import written
from logspark.session import new_subdir
from logspark.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and near-duplicate class."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents", ["doc_id", "text"]))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts per kind, all spans, and a digest of them."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    paths, findings = secret_scan.scan(docs, "doc_id", "text", secret_scan.new_ledger(spark))
    lists = secret_scan.span_lists(findings)
    joined = paths.join(lists, "blob", "left").withColumn("spans", F.coalesce("spans", F.array().cast(lists.schema["spans"].dataType)))
    text = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def number(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return joined.select(F.col("path").alias("doc_id"), number("assign").alias("n_assign"), number("access").alias("n_access"),
                         number("hex").alias("n_hex"), F.sha2(text, 256).alias("base_sha256"), text.alias("spans"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "source"])
    return mixing.copies(docs).select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                                      (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and place in it, equal texts kept together and row counts even."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return sharding.shard_copies_together(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality measures and verdict, its host's record included."""
    return quality.judge(read_table(spark, data_dir, "documents", ["doc_id", "text", "source"]))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to web archives and read back: its payload's size and digest, and what it revisits."""
    path = f"{new_subdir(spark, 'archive')}/warc"
    warc.write_captures(read_table(spark, data_dir, "pages", ["page_id", "url", "html"]), path)
    records = warc.read_records(spark, path).select(
        "*", F.octet_length("payload").cast("long").alias("bytes"), F.sha1("payload").alias("sha1")).drop("payload")
    captures = written(warc.assemble(written(records, "records")).select(
        "capture_id", F.col("metadata.fields")["page-id"].cast("long").alias("page_id"), F.col("response.type").alias("record_type"),
        F.col("response.bytes").alias("bytes"), F.col("response.sha1").alias("sha1"), F.col("response.refers_to").alias("_to")), "captures")
    held = captures.filter(F.col("record_type") == "response").select(
        F.col("capture_id").alias("_held"), F.col("page_id").alias("refers_to"), F.col("bytes").alias("_bytes"), F.col("sha1").alias("_sha1"))
    return captures.join(held, F.col("_to") == F.col("_held"), "left").select(
        "page_id", F.coalesce("_bytes", "bytes").alias("payload_bytes"), F.coalesce("_sha1", "sha1").alias("payload_digest"),
        "record_type", "refers_to")


def packed_token_ids(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's token ids, written to compact files and read back: their place, number and checksum."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = new_subdir(spark, "token-files")
    tokens = written(token_files.tokenize(read_table(spark, data_dir, "documents", ["doc_id", "text"]), tokenizer, 1), "tokens", "zstd")
    token_files.write_token_files(tokens, path, token_files.id_type(tokenizer))
    found = written(token_files.read_token_files(spark, path, with_ids=False), "found")
    return token_files.with_global_starts(found).select(F.col("id").alias("doc_id"), "start", "n_tokens", "ids_crc32")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its number of near-duplicates and its class."""
    return embeddings.near_duplicates(read_table(spark, data_dir, "embeddings", ["vec_id", "embedding", "label"]))


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's SentencePiece ids, and whether they decode to its text."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return piece_tokenizer.encode(read_table(spark, data_dir, "documents", ["doc_id", "text"]), model)


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10 probability under a bigram model of the corpus, and under plain word frequencies."""
    return language_model.score(read_table(spark, data_dir, "documents", ["doc_id", "text"]))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of lines, how many of them others repeat, and a digest of the rest."""
    kept = line_runs.drop_repeated_lines(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def aligned_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How a byte-level and a SentencePiece tokenizer agree on every document, and how common its pairs of linked ids are."""
    files = [os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return token_alignment.link_counts(read_table(spark, data_dir, "documents", ["doc_id", "text"]), *files)
