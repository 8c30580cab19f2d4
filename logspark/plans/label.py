"""Labelling queries and reports over labelled logs.

Every function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logspark.functions import tokens as T
from logspark.functions.times import cut_fraction, parse_time
from logspark.operators import labeling as LB
from logspark.operators.timeline import timeline_events
from logspark.plans.logs import RAW_COLUMNS, raw_logs
from logspark.plans.train import merged_messages, write_feature_library
from logspark.session import new_subdir, work_dir
from logspark.sinks.day_store import DayStore, day_key
from logspark.sinks.files import export_text, replace_table, write_parquet, write_partitions
from logspark.sources.tables import read_table
from logspark.sources.text import load_alarms

LABELLED_SCHEMA = "log_id long, label string, event_time string, ip string, message string, timepartition string"
LABELLED_COLUMNS = ["log_id", "label", "event_time", "ip", "message", "timepartition"]


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feature_library", ["label", "feature"])


def _tokens_of_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_logs(spark, data_dir, RAW_COLUMNS).withColumn("tokens", T.clean_tokens("message"))


def label_rows(spark: SparkSession, data_dir: str, library: DataFrame) -> DataFrame:
    """Every raw row with the longest signature of ``library`` contained in its tokens."""
    return LB.label_by_containment(_tokens_of_raw(spark, data_dir), library).select(*LABELLED_COLUMNS)


def label_logs_containment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row with the longest stored signature contained in its tokens."""
    return label_rows(spark, data_dir, features(spark, data_dir))


def write_labelled_logs(labelled: DataFrame, path: str, run_id: str) -> None:
    """Append labelled rows to the stored table, partitioned by timepartition and run.

    Rows of other runs stay.  A run that is repeated under its ``run_id``
    replaces its own rows of each day, so a retry leaves no duplicates.
    """
    write_partitions(labelled.select(*LABELLED_COLUMNS).withColumn("run_id", F.lit(run_id)), path, ["timepartition", "run_id"])


def write_training_labels(spark: SparkSession, data_dir: str, path: str, run_id: str) -> None:
    """Train a library from the raw logs, store it in ``path`` and append the raw rows labelled by it."""
    write_feature_library(spark, data_dir, path)
    labelled = label_rows(spark, data_dir, features(spark, path))
    write_labelled_logs(labelled, f"{path}/labelled_logs", run_id)


def train_and_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row labelled by the library that the raw logs themselves give, with the signature that matched."""
    path = new_subdir(spark, "trained")
    write_training_labels(spark, data_dir, path, "first")
    library = features(spark, path).select("label", T.feature_tokens("feature").alias("feature"))
    rows = spark.read.schema(LABELLED_SCHEMA).parquet(f"{path}/labelled_logs")
    return (rows.join(library, "label", "left")
            .select("log_id", "event_time", "ip", "message", "timepartition", "label", "feature"))


def label_logs_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row labelled by token votes (Warning for ties, NoTag below the rate)."""
    labelled = LB.label_by_votes(_tokens_of_raw(spark, data_dir), features(spark, data_dir))
    return labelled.select(*LABELLED_COLUMNS)


def feature_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverted index of the feature library with signature lengths."""
    return LB.feature_index(features(spark, data_dir))


def feature_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature label with its member training-document ids."""
    lib = read_table(spark, data_dir, "feature_library", ["label", "doc_ids"])
    pairs = (lib.select("label", F.explode(F.filter(F.split("doc_ids", ","), lambda x: x != "")).alias("d"))
             .select("label", F.col("d").cast("bigint").alias("doc_id")).distinct())
    sizes = pairs.groupBy("label").agg(F.count(F.lit(1)).alias("n_members"))
    return pairs.join(sizes, "label").select("label", "doc_id", "n_members")


def route_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows split into label / warning / notag routes, counted."""
    df = read_table(spark, data_dir, "labelled_logs", ["label"])
    return (df.withColumn("route", LB.route_of("label")).groupBy("route")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("label").alias("n_labels")))


def daily_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Containment-labelled raw rows counted per day, host and label."""
    labelled = label_logs_containment(spark, data_dir).withColumn("ip", F.trim("ip"))
    return labelled.groupBy("timepartition", "ip", "label").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("log_id").alias("n_distinct_ids"))


def unmatched_message_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned messages no signature matches: rows, hosts and day range."""
    rows = _tokens_of_raw(spark, data_dir)
    labelled = LB.label_by_containment(rows, features(spark, data_dir))
    free = labelled.filter(F.col("label") == "")
    return (free.groupBy("tokens")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct(F.trim("ip")).alias("n_hosts"),
                 F.min("timepartition").alias("first_day"), F.max("timepartition").alias("last_day"))
            .select(T.join_tokens("tokens").alias("message"), "n_rows", "n_hosts", "first_day", "last_day"))


def signature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per signature, the raw rows it labels by containment, by votes and by both.

    Shows where the two labellers disagree and which signatures are never used.
    """
    work_dir(spark)
    library = features(spark, data_dir)
    counts = (_tokens_of_raw(spark, data_dir).filter(F.size("tokens") > 0)
              .groupBy("tokens").agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True))
    held = LB.containment_labels(counts, library).withColumnRenamed("label", "held")
    voted = LB.vote_labels(counts, library).withColumnRenamed("label", "voted")
    pairs = (counts.join(held, "tokens").join(voted, "tokens").groupBy("held", "voted").agg(F.sum("n").alias("n")))
    given = F.explode(F.array_distinct(F.array("held", "voted"))).alias("label")
    per_label = pairs.select("*", given).groupBy("label").agg(
        *[F.sum(F.when(hit, F.col("n"))).alias(name) for name, hit in (
            ("n_contained", F.col("held") == F.col("label")), ("n_voted", F.col("voted") == F.col("label")),
            ("n_both", F.col("held") == F.col("voted")))])
    return (library.select("label").distinct().join(per_label, "label", "left")
            .select("label", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_contained", "n_voted", "n_both")]))


def new_labelled_rows(spark: SparkSession, data_dir: str, store: DataFrame) -> DataFrame:
    """The distinct raw rows whose id ``store`` lacks, labelled by containment.

    Equal rows have equal labels, so rows are compared with their label, which is shorter than their tokens.
    """
    rows = label_logs_containment(spark, data_dir)
    return rows.join(store.select("log_id").distinct(), "log_id", "left_anti").distinct().select(*LABELLED_COLUMNS)


def extend_labelled_store(spark: SparkSession, data_dir: str, path: str) -> None:
    """Append the raw rows that the labelled table in ``path`` lacks, by day; a second run adds nothing."""
    store = spark.read.schema(LABELLED_SCHEMA).parquet(path)
    write_parquet(new_labelled_rows(spark, data_dir, store), path, ["timepartition"], mode="append")


def update_labelled_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled store with the raw rows it lacked; stored rows keep their labels."""
    store = read_table(spark, data_dir, "labelled_logs", LABELLED_COLUMNS)
    return (store.withColumn("is_new", F.lit(False))
            .unionByName(new_labelled_rows(spark, data_dir, store).withColumn("is_new", F.lit(True))))


def relabel_days(store: DayStore, library: DataFrame) -> list[str]:
    """Label the stored rows by the current ``library`` and replace the days on which a label differs; returns them.

    ``old_label`` keeps what a replaced row was labelled before.  A second run
    with the same library replaces nothing.
    """
    def relabelled(rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("old_label", F.col("label")).drop("label").withColumn("tokens", T.clean_tokens("message"))
        return LB.label_by_containment(rows, library)
    stale = relabelled(store.read()).filter(~F.col("label").eqNullSafe(F.col("old_label"))).select(day_key("timepartition").alias("day"))
    days = [r.day for r in stale.distinct().collect()]
    return store.replace(relabelled(store.read(days))) if days else []


def relabel_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored logs relabelled by the current feature library, with the label that each had before."""
    store = DayStore(spark, new_subdir(spark, "labelled-store"), f"{LABELLED_SCHEMA}, old_label string")
    store.replace(read_table(spark, data_dir, "labelled_logs", LABELLED_COLUMNS).withColumn("old_label", F.col("label")))
    relabel_days(store, features(spark, data_dir))
    return store.read().select("log_id", "old_label", "label", (~F.col("label").eqNullSafe(F.col("old_label"))).alias("changed"),
                               "event_time", "ip", "message", "timepartition")


def alarm_lead_up(spark: SparkSession, data_dir: str, minutes: int = 30) -> DataFrame:
    """For each alarm, the log labels of its host in the minutes before it.

    Logs and alarms meet by host and time slot, each alarm in the two slots
    that its lead-up touches.  An alarm without such logs has one row: the one
    that both of its slots give when neither has any.
    """
    alarms = (timeline_events(load_alarms(read_table(spark, data_dir, "alarm_lines")), "time", "label")
              .select("ip", F.col("time").alias("alarm_time"), F.col("label").alias("alarm")))
    logs = (label_logs_containment(spark, data_dir).filter(~F.col("label").isin("", "notag")).distinct()
            .select(F.trim("ip").alias("ip"), parse_time(cut_fraction("event_time")).alias("time"), F.col("label").alias("log_label"))
            .filter(F.col("ip").isNotNull() & F.col("time").isNotNull())
            .groupBy("ip", "time", "log_label").agg(F.count(F.lit(1)).alias("n")))

    def slot(time: str):
        return F.floor(F.expr(f"timestampdiff(SECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {time})") / (60 * minutes))
    logs = logs.select(F.col("ip").alias("log_ip"), slot("time").alias("log_slot"), "time", "log_label", "n")
    leads_up = ((F.col("ip") == F.col("log_ip")) & (F.col("slot") == F.col("log_slot")) & (F.col("time") < F.col("alarm_time"))
                & (F.col("time") >= F.col("alarm_time") - F.make_dt_interval(mins=F.lit(minutes))))
    near = alarms.withColumn("slot", F.explode(F.array(slot("alarm_time") - 1, slot("alarm_time")))).join(logs, leads_up, "left")
    found = near.groupBy("ip", "alarm_time", "alarm", "log_label").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_rows"), F.min("time").alias("first_time"), F.max("time").alias("last_time"),
        F.count_if(F.col("log_label").isNull()).alias("empty_slots"))
    return found.filter(F.col("log_label").isNotNull() | (F.col("empty_slots") == 2)).drop("empty_slots")


def upper_column(spark: SparkSession, data_dir: str, column: str = "message") -> DataFrame:
    """Labelled logs with one text column upper-cased, stored as the table ``labelled_logs_upper``."""
    df = read_table(spark, data_dir, "labelled_logs", LABELLED_COLUMNS)
    replace_table(df.withColumn(column, F.upper(column)), "labelled_logs_upper", new_subdir(spark, "tables"))
    return spark.table("labelled_logs_upper")


def export_table_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled logs as ';'-joined text lines, null as ''."""
    from logspark.sinks.files import delimited_lines
    return delimited_lines(read_table(spark, data_dir, "labelled_logs", LABELLED_COLUMNS), ";")


def write_table_text(spark: SparkSession, data_dir: str, path: str) -> None:
    export_text(read_table(spark, data_dir, "labelled_logs", LABELLED_COLUMNS), path, ";")


def copy_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature library copied row by row into the table ``feature_library_copy`` of the same schema."""
    library = read_table(spark, data_dir, "feature_library", ["label", "feature", "doc_ids"])
    replace_table(library, "feature_library_copy", new_subdir(spark, "tables"))
    return spark.table("feature_library_copy")


def ip_partition_filter(spark: SparkSession, data_dir: str, day_from: str = "2026-03-05",
                        day_to: str = "2026-03-11") -> DataFrame:
    """One host's labelled logs within a range of day partitions.

    The host (most rows, ties to the smallest) is found first; it is then a
    literal in the filter, so both predicates reach the Parquet scan.
    """
    df = read_table(spark, data_dir, "labelled_logs", LABELLED_COLUMNS)
    top = (df.filter(F.col("ip").isNotNull()).groupBy("ip").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.desc("n"), F.asc("ip")).limit(1).collect())
    if not top:
        return df.limit(0)
    return df.filter((F.col("ip") == F.lit(top[0]["ip"]))
                     & (F.col("timepartition") >= day_from) & (F.col("timepartition") <= day_to))


def labelled_log_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose id is in a merged group, each once, with that group's labels.

    A row belongs to the group of its own message.  A row whose message has
    no tokens belongs to the first group that holds another row of its id.
    """
    grouped, groups = merged_messages(spark, data_dir)
    own = grouped.select("message", "component").distinct()
    by_id = grouped.groupBy("log_id").agg(F.min("component").alias("component"))
    rows = raw_logs(spark, data_dir, RAW_COLUMNS)
    found = rows.join(own, "message").unionByName(rows.join(own, "message", "left_anti").join(by_id, "log_id"))
    return found.join(groups, "component").select(*RAW_COLUMNS, F.col("labels").alias("group_labels"))


def write_labelled_log_copy(labelled: DataFrame, path: str) -> None:
    """Store the labelled copy of the log store by ingest day."""
    write_parquet(labelled, path, ["timepartition"])


def label_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message of the merged groups with a host that sent it, how often, and its labels.

    ``label`` names the message's vector; ``group_label`` is the smallest such
    name in its group.
    """
    grouped, groups = merged_messages(spark, data_dir)
    own = grouped.select("message", "label", "component").distinct()
    counts = (raw_logs(spark, data_dir, ["ip", "message"]).groupBy("message", F.trim("ip").alias("ip"))
              .agg(F.count(F.lit(1)).alias("n_rows")))
    return (counts.join(own, "message").join(groups.select("component", F.element_at("labels", 1).alias("group_label")), "component")
            .select("group_label", "label", "message", "ip", "n_rows"))


def write_label_report(report: DataFrame, path: str) -> None:
    """The report as text ordered by label, one message and host per line."""
    export_text(report.orderBy("group_label", "label", "message", "ip"), path, "\t", ["group_label", "label", "n_rows", "ip", "message"])


# ---- reference SQL (DuckDB, tables as views by name) ----------------------

ROUTE_COUNTS_SQL = """
SELECT CASE WHEN label IS NOT DISTINCT FROM 'Warning' THEN 'warning'
            WHEN label IS NOT DISTINCT FROM 'NoTag' THEN 'notag' ELSE 'label' END AS route,
       count(*) AS n_rows, count(DISTINCT label) AS n_labels
FROM labelled_logs GROUP BY 1
"""

FEATURE_MEMBERS_SQL = """
WITH p AS (
  SELECT DISTINCT label, CAST(d AS BIGINT) AS doc_id
  FROM (SELECT label, unnest(string_split(doc_ids, ',')) AS d FROM feature_library)
  WHERE d <> '')
SELECT label, doc_id, count(*) OVER (PARTITION BY label) AS n_members FROM p
"""

FEATURE_INDEX_SQL = """
WITH f AS (SELECT label, list_filter(string_split(feature, ' '), lambda x: x <> '') AS t FROM feature_library)
SELECT token, label, count(*) AS n, any_value(len(t)) AS feature_len
FROM (SELECT label, t, unnest(t) AS token FROM f) GROUP BY token, label
"""

FEATURE_COPY_SQL = "SELECT label, feature, doc_ids FROM feature_library"

LABELLED_TEXT_SQL = """
SELECT concat_ws(';', coalesce(CAST(log_id AS VARCHAR), ''), coalesce(label, ''), coalesce(event_time, ''),
                 coalesce(ip, ''), coalesce(message, ''), coalesce(timepartition, '')) AS line
FROM labelled_logs
"""

BUSIEST_HOST_WEEK_SQL = """
WITH h AS (SELECT ip FROM labelled_logs WHERE ip IS NOT NULL GROUP BY ip ORDER BY count(*) DESC, ip LIMIT 1)
SELECT l.log_id, l.label, l.event_time, l.ip, l.message, l.timepartition
FROM labelled_logs l JOIN h ON l.ip = h.ip
WHERE l.timepartition BETWEEN '2026-03-05' AND '2026-03-11'
"""
