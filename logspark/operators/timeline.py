"""Merged log/alarm timelines and per-host sliding-window transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logspark.functions.times import parse_time
from logspark.session import work_dir


def timeline_events(df: DataFrame, time: str, label: str, key: str = "ip",
                    day_from: str | None = None, day_to: str | None = None) -> DataFrame:
    """Distinct (key, time, label) events with a parsed time.

    Rows with null or '' time, label or key, and times that are not
    ``yyyy-MM-dd HH:mm:ss``, are dropped.  The optional day range filters on
    ``timepartition`` and is pushed into the scan.
    """
    if day_from is not None:
        df = df.filter(F.col("timepartition") >= day_from)
    if day_to is not None:
        df = df.filter(F.col("timepartition") <= day_to)
    return (df.filter(_filled(time) & _filled(label) & _filled(key))
            .select(F.col(key).alias(key), parse_time(time).alias("time"), F.col(label).alias("label"))
            .filter(F.col("time").isNotNull())
            .distinct())


def _filled(c: str):
    return F.col(c).isNotNull() & (F.col(c) != "")


def merged_timeline(logs: DataFrame, alarms: DataFrame, key: str = "ip") -> DataFrame:
    """UNION ALL of distinct log events and distinct alarm events per host.

    An event present on both sides stays twice, tagged by ``source``.
    """
    return (logs.withColumn("source", F.lit("log"))
            .unionByName(alarms.withColumn("source", F.lit("alarm"))))


def transactions(timeline: DataFrame, size_minutes: int = 30, step_minutes: int = 10,
                 key: str = "ip") -> DataFrame:
    """Sliding windows of labels per host, kept when they hold an alarm.

    Windows are [t0 + k*step, t0 + k*step + size) for k = 0, 1, ... while the
    start is before the host's last event, t0 being its first event.  An
    event at offset d from t0 belongs to windows k in
    [max(0, floor((d - size)/step) + 1), floor(d/step)], so each event is
    expanded to size/step window numbers and the windows are a plain
    group-by on (host, k): no per-host loop and no host-sized group in one
    task.  A window is kept when it holds more than one distinct label and
    at least one label of the host's alarm set.
    """
    size, step = size_minutes * 60, step_minutes * 60
    # The timeline feeds three branches (events, host bounds, host alarm
    # codes); writing it once to the shared checkpoint folder replaces three
    # scans and distinct shuffles of the sources with one.
    work_dir(timeline.sparkSession)
    timeline = timeline.checkpoint(eager=True)
    bounds = timeline.groupBy(key).agg(F.min("time").alias("_t0"), F.max("time").alias("_tl"))
    alarm_labels = (timeline.filter(F.col("source") == "alarm").select(key, "label").distinct()
                    .withColumn("_alarm", F.lit(True)))
    ev = (timeline.select(key, "time", "label").distinct()
          .join(bounds, key)
          .join(alarm_labels, [key, "label"], "left")
          .withColumn("_d", F.expr("timestampdiff(SECOND, _t0, time)"))
          .withColumn("_span", F.expr("timestampdiff(SECOND, _t0, _tl)")))
    k_lo = F.greatest(F.lit(0), F.floor((F.col("_d") - F.lit(size)) / F.lit(step)) + 1)
    # The last window starts strictly before the host's last event.
    k_last = F.ceil(F.col("_span") / F.lit(step)) - 1
    k_hi = F.least(F.floor(F.col("_d") / F.lit(step)), k_last)
    exploded = ev.withColumn("k", F.explode(
        F.when(k_hi >= k_lo, F.sequence(k_lo.cast("bigint"), k_hi.cast("bigint")))))
    windows = exploded.groupBy(key, "k", "_t0").agg(
        F.array_sort(F.collect_set("label")).alias("items"),
        F.max(F.coalesce(F.col("_alarm"), F.lit(False))).alias("_has_alarm"))
    start = F.col("_t0") + F.make_dt_interval(secs=F.col("k") * F.lit(step))
    return (windows.filter((F.size("items") > 1) & F.col("_has_alarm"))
            .select(key, start.alias("window_start"),
                    (start + F.make_dt_interval(secs=F.lit(size))).alias("window_end"), "items"))
