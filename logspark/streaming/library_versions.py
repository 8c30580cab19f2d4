"""A signature library that changes while the stream labeller runs.

Each version is stored with the moment from which it holds.  A record is
labelled by the version that held when it arrived, so labels depend neither on
the borders of batches nor on when a batch is repeated, and a new version is
taken up by the first batch after it is published.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logspark.functions import tokens as T
from logspark.operators.labeling import label_by_votes, vote_index
from logspark.sinks.files import path_exists, write_partitions
from logspark.streaming.labeller import BATCH_INTERVAL

VERSIONS = "label string, feature string, valid_from timestamp_ntz, version int"
LABELLED = "topic string, kafka_partition int, kafka_offset bigint, arrival_time timestamp_ntz, version int, label string, batch_id bigint"
START = datetime.datetime(1, 1, 1)


def publish(library: DataFrame, path: str, valid_from: datetime.datetime = START) -> int:
    """Store ``library`` (label, feature) as the next version; returns its number, from 1.

    It holds from ``valid_from`` on, which must lie after the start of the last
    version, and after the last record that was labelled already.
    """
    spark = library.sparkSession
    last = valid_since(spark, path)[-1:] if path_exists(spark, path) else []
    if last and last[0][1] >= valid_from:
        raise ValueError(f"version {last[0][0]} holds from {last[0][1]} on; a new one must start later")
    version = last[0][0] + 1 if last else 1
    (library.select("label", "feature", F.lit(valid_from).cast("timestamp_ntz").alias("valid_from"), F.lit(version).alias("version"))
     .coalesce(1).write.mode("append").parquet(path))
    return version


def valid_since(spark: SparkSession, path: str) -> list[tuple[int, datetime.datetime]]:
    """(version, start) of every version, in order; a library holds hundreds of signatures and few versions."""
    rows = spark.read.schema(VERSIONS).parquet(path).groupBy("version").agg(F.min("valid_from").alias("start"))
    return [(r.version, r.start) for r in rows.orderBy("version").collect()]


def start_versioned_stream(stream: DataFrame, library_path: str, out_dir: str, checkpoint_dir: str,
                           available_now: bool = False) -> StreamingQuery:
    """Label each record by votes against the version that held at its arrival; a repeated batch replaces its own rows."""
    indexes: dict = {}

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        versions = valid_since(spark, library_path)
        version = F.lit(versions[0][0])
        for number, start in versions[1:]:
            version = F.when(F.col("arrival_time") >= F.lit(start).cast("timestamp_ntz"), number).otherwise(version)
        records = batch.select("topic", "kafka_partition", "kafka_offset", "arrival_time", version.alias("version"),
                               T.clean_tokens(F.get("fields", 3)).alias("tokens"))
        labelled = None
        for (number,) in records.select("version").distinct().collect():
            if number not in indexes:
                indexes[number] = vote_index(spark.read.schema(VERSIONS).parquet(library_path).filter(F.col("version") == number))
            part = label_by_votes(records.filter(F.col("version") == number), None, index=indexes[number])
            labelled = part if labelled is None else labelled.unionByName(part)
        if labelled is not None:
            write_partitions(labelled.drop("tokens").withColumn("batch_id", F.lit(batch_id)), out_dir, ["batch_id"])

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=BATCH_INTERVAL)).start()


def read_versioned(spark: SparkSession, out_dir: str) -> DataFrame:
    """All rows labelled so far."""
    return spark.read.schema(LABELLED).parquet(out_dir).drop("batch_id")
