"""Parsing queries: multi-line program logs and GBK centre logs.

Every function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logspark.sinks.files import write_parquet
from logspark.sources import text as X
from logspark.sources.tables import read_table

CENTER_YEAR = "2026"
SEGMENT_RE = r"^[A-Z]{6}-[0-9]{3}-[A-Z]{3}-CL-SEV[0-9]+$"


def read_multiline_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Program log lines joined back into records."""
    return X.read_multiline_logs(read_table(spark, data_dir, "program_log_lines", spread=True))


def parse_record(text) -> list[Column]:
    """time_stamp, process_id, level, source, message of a record header.

    The text is split at every ' ', ',' and ': '.
    """
    p = F.split(text, ": | |,", -1)
    return [F.when(F.get(p, 1).isNotNull(), F.concat_ws(" ", F.get(p, 0), F.get(p, 1))).alias("time_stamp"),
            F.get(p, 2).alias("process_id"), F.get(p, 3).alias("level"), F.get(p, 4).alias("source"),
            F.array_join(F.slice(p, 6, F.greatest(F.size(p) - 5, F.lit(1))), " ").alias("message")]


def parse_program_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header records parsed into time, process id, level, source and message."""
    records = read_multiline_logs(spark, data_dir).filter("has_header")
    return records.select("file_name", "first_line_no", *parse_record(F.col("text")))


def program_log_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record count and skipped (headerless) record count."""
    return read_multiline_logs(spark, data_dir).agg(
        F.count_if("has_header").alias("n_records"), F.count_if(~F.col("has_header")).alias("n_skipped"))


def decode_gbk_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centre-log lines decoded from GBK."""
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    spark.conf.set("spark.sql.legacy.codingErrorAction", "true")
    lines = read_table(spark, data_dir, "center_log_lines")
    return lines.select("file_name", "line_no", X.decode_gbk("raw_line").alias("text")) \
        .withColumn("n_chars", F.char_length("text").cast("int"))


def parse_center_text(text, year: str = CENTER_YEAR) -> list[Column]:
    """Validated centre-log fields (null unless status is 'ok')."""
    p = F.split(text, "[; ]", -1)
    ok = ((F.size(p) >= 6)
          & F.coalesce(F.get(p, 3).rlike(f"^{year}-[0-9]{{1,2}}-[0-9]{{1,2}}$"), F.lit(False))
          & F.coalesce(F.get(p, 4).rlike(r"^[0-9]{2}:[0-9]{2}:[0-9]{2}$"), F.lit(False))
          & F.coalesce(F.get(p, 5).rlike(SEGMENT_RE), F.lit(False)))
    m = F.array_join(F.slice(p, 7, F.greatest(F.size(p) - 6, F.lit(1))), " ")
    colon = F.instr(m, ":") > 0
    pieces = F.split(m, ":", -1)
    source = F.when(colon, F.get(pieces, 0)).otherwise(F.lit(""))
    message = F.when(colon, F.array_join(F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(1))), " ")).otherwise(m)
    def keep(c):
        return F.when(ok, c)
    return [F.when(ok, F.lit("ok")).otherwise(F.lit("rejected")).alias("status"),
            keep(F.get(p, 0)).alias("service_name"), keep(F.get(p, 1)).alias("net_type"),
            keep(F.get(p, 2)).alias("ip"), keep(F.concat_ws(" ", F.get(p, 3), F.get(p, 4))).alias("time_stamp"),
            keep(F.get(p, 5)).alias("segment"), keep(source).alias("source"), keep(message).alias("message")]


def parse_center_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centre-log lines validated and split; invalid lines marked rejected."""
    decoded = decode_gbk_lines(spark, data_dir)
    return decoded.select("file_name", "line_no", *parse_center_text(F.col("text")))


def write_center_logs(spark: SparkSession, data_dir: str, path: str) -> None:
    """Valid records, and rejected lines with their text, to two tables."""
    parsed = decode_gbk_lines(spark, data_dir).select("file_name", "line_no", "text", *parse_center_text(F.col("text")))
    write_parquet(parsed.filter(F.col("status") == "ok").drop("text"), f"{path}/records")
    write_parquet(parsed.filter(F.col("status") != "ok").select("file_name", "line_no", "text"), f"{path}/rejects")


def write_program_logs(spark: SparkSession, data_dir: str, path: str) -> None:
    """Store the parsed program log records."""
    write_parquet(parse_program_logs(spark, data_dir), path)
