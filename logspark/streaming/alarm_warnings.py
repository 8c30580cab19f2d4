"""Warnings of alarms that a host's past ties to the log label just seen.

Bus records are labelled by votes and meet the rules (ip, label, alarm,
confidence) of their host.  The bus delivers at least once, and a copy may
come at any time later, so each batch leaves out what earlier batches have
warned of.  The table of warnings is itself that memory; it is partitioned by
ranges of offsets, so that only the ranges of a batch's records are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logspark.operators.labeling import maybe_broadcast, vote_index
from logspark.sinks.files import write_partitions
from logspark.streaming.labeller import BATCH_INTERVAL, label_records

OFFSETS = 1_000_000
KEY = ["topic", "kafka_partition", "kafka_offset", "alarm"]
COLUMNS = ["topic", "kafka_partition", "kafka_offset", "event_time", "ip", "label", "alarm", "confidence"]
STORED = ("topic string, kafka_partition int, kafka_offset bigint, event_time string, ip string, label string, "
          "alarm string, confidence double, offset_range bigint, batch_id bigint")


def start_warning_stream(stream: DataFrame, features: DataFrame, rules: DataFrame, out_dir: str, checkpoint_dir: str,
                         available_now: bool = False) -> StreamingQuery:
    """Append a warning to ``out_dir`` for each delivery and each rule of its host and label.

    ``rules`` are read again by every batch, so give them as a stored table.
    Records without a clear label, or without a host, raise no warning.  A
    batch that is replayed after a failure replaces its own warnings.
    """
    spark = stream.sparkSession
    index, rules = vote_index(features), maybe_broadcast(rules.select("ip", "label", "alarm", "confidence"))
    places = ["offset_range", "batch_id"]
    spark.createDataFrame([], STORED).write.mode("append").partitionBy(*places).parquet(out_dir)  # so that it can be read

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        found = (label_records(batch, None, index=index).filter(F.col("route") == "label")
                 .join(rules, ["ip", "label"]).dropDuplicates(KEY)
                 .withColumn("offset_range", F.floor(F.col("kafka_offset") / OFFSETS)))
        earlier = batch.sparkSession.read.schema(STORED).parquet(out_dir).filter(F.col("batch_id") < batch_id)
        ranges = found.select("offset_range").distinct()
        told = earlier.join(ranges, "offset_range", "left_semi").select("offset_range", *KEY)
        fresh = found.join(told, ["offset_range", *KEY], "left_anti")
        write_partitions(fresh.select(*COLUMNS, "offset_range", F.lit(batch_id).cast("long").alias("batch_id")), out_dir, places)

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=BATCH_INTERVAL)).start()


def read_warnings(spark: SparkSession, out_dir: str) -> DataFrame:
    """All warnings so far."""
    return spark.read.schema(STORED).parquet(out_dir).select(*COLUMNS)
