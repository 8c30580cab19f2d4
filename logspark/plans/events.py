"""One labelled event table from the raw, program and centre logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logspark.functions import tokens as T
from logspark.functions.times import cut_fraction, parse_any_time
from logspark.operators.labeling import label_by_containment
from logspark.plans.label import features
from logspark.plans.logs import RAW_COLUMNS, raw_logs
from logspark.plans.parse import parse_center_logs, parse_program_logs
from logspark.sinks.files import write_parquet


def label_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of the three log sources with a real timestamp and its signature label.

    Raw rows that an ingest replay repeats count once.  A record whose time
    can't be read stays, with a null time.
    """
    def events(source: str, rows: DataFrame, record_id, time: str, ip) -> DataFrame:
        return rows.select(F.lit(source).alias("source"), record_id.alias("record_id"),
                           parse_any_time(cut_fraction(time)).alias("event_time"), ip.alias("ip"), "message", "label")

    library = features(spark, data_dir)

    def labelled(rows: DataFrame) -> DataFrame:
        return label_by_containment(rows.withColumn("tokens", T.clean_tokens("message")), library).drop("tokens")

    raw = events("raw", labelled(raw_logs(spark, data_dir, RAW_COLUMNS)).distinct(), F.col("log_id").cast("string"), "event_time", F.trim("ip"))
    program = events("program", labelled(parse_program_logs(spark, data_dir)), F.concat_ws(":", "file_name", "first_line_no"),
                     "time_stamp", F.lit(None).cast("string"))
    center = events("center", labelled(parse_center_logs(spark, data_dir).filter(F.col("status") == "ok")), F.concat_ws(":", "file_name", "line_no"),
                    "time_stamp", F.trim("ip"))
    return raw.unionByName(program).unionByName(center)


def write_labelled_events(events: DataFrame, path: str) -> None:
    """Store the event table by source and day; records without a time have a null day."""
    write_parquet(events.withColumn("day", F.to_date("event_time")), path, ["source", "day"])
