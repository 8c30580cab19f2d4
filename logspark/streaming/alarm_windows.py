"""Each host's alarm windows, kept up to date from the live log stream.

Windows start at fixed steps of the clock, so an event's windows follow from
its time alone and no host's history is needed to place it.  The table holds
one row per host, window and label.  A batch adds the rows that its events are
the first to cause, to windows of any age: late records count like all others,
and copies, restarts and another order of arrival lead to the same windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logspark.functions.times import cut_fraction, parse_time
from logspark.operators.labeling import vote_index
from logspark.sinks.files import write_partitions
from logspark.streaming.labeller import BATCH_INTERVAL, label_records

PLACE = ["ip", "window_start", "label"]
STORED = "ip string, window_start timestamp_ntz, label string, day string, batch_id bigint"


def window_labels(events: DataFrame, minutes: int = 30, step: int = 10) -> DataFrame:
    """(ip, window_start, label), distinct, for events (ip, time, label) and every window that holds them."""
    return (events.select("ip", F.window("time", f"{minutes} minutes", f"{step} minutes").alias("w"), "label")
            .select("ip", F.col("w.start").alias("window_start"), "label").distinct())


def start_window_stream(stream: DataFrame, features: DataFrame, out_dir: str, checkpoint_dir: str, minutes: int = 30, step: int = 10,
                        available_now: bool = False) -> StreamingQuery:
    """Keep the labels of every window in ``out_dir``.  Records without a host or a real time are left out."""
    index = vote_index(features)
    stream.sparkSession.createDataFrame([], STORED).write.mode("append").partitionBy("day", "batch_id").parquet(out_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        events = (label_records(batch, None, index=index).withColumn("time", parse_time(cut_fraction("event_time")))
                  .filter((F.col("ip") != "") & F.col("time").isNotNull()))
        found = window_labels(events, minutes, step).withColumn("day", F.date_format("window_start", "yyyy-MM-dd"))
        stored = batch.sparkSession.read.schema(STORED).parquet(out_dir).filter(F.col("batch_id") < batch_id)
        # Only the days of this batch's events are read.
        known = stored.join(F.broadcast(found.select("day").distinct()), "day", "left_semi").select("day", *PLACE)
        write_partitions(found.join(known, ["day", *PLACE], "left_anti").withColumn("batch_id", F.lit(batch_id).cast("long")),
                         out_dir, ["day", "batch_id"])

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=BATCH_INTERVAL)).start()


def read_alarm_windows(spark: SparkSession, out_dir: str, alarms: DataFrame, minutes: int = 30, step: int = 10) -> DataFrame:
    """(ip, window_start, window_end, items) of the windows with an alarm and more than one label.

    ``alarms``: the distinct alarm events (ip, time, label) known by now.
    """
    logs = spark.read.schema(STORED).parquet(out_dir).select(*PLACE, F.lit(False).alias("is_alarm"))
    raised = window_labels(alarms, minutes, step).withColumn("is_alarm", F.lit(True))
    # Windows without an alarm are most of all; they go before labels are gathered.
    logs = logs.join(raised.select("ip", "window_start").distinct(), ["ip", "window_start"], "left_semi")
    return (logs.unionByName(raised).groupBy("ip", "window_start").agg(F.array_sort(F.collect_set("label")).alias("items"))
            .filter(F.size("items") > 1)
            .select("ip", "window_start", (F.col("window_start") + F.make_dt_interval(mins=F.lit(minutes))).alias("window_end"), "items"))
