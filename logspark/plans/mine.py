"""Mining queries: alarms, merged timelines, windows, trees, itemsets, rules.

Every function takes ``(spark, data_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logspark.operators import mining as M
from logspark.operators.closed_sets import alarm_sets
from logspark.operators.timeline import merged_timeline as merge_events
from logspark.operators.timeline import timeline_events, transactions
from logspark.session import work_dir
from logspark.sinks.files import export_text, write_parquet
from logspark.sources import text as X
from logspark.sources.tables import read_table

WINDOW_MINUTES = 30
STEP_MINUTES = 10
BASKET_SUPPORT = 0.05
MIN_CONFIDENCE = 0.5


# ---- alarms -------------------------------------------------------------

def read_alarm_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alarm export lines split into time and three fields."""
    return X.read_alarm_text(read_table(spark, data_dir, "alarm_lines"))


def load_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated alarm lines as alarm rows (time, alarm_no, label, ip, day)."""
    return X.load_alarms(read_table(spark, data_dir, "alarm_lines"))


def write_alarms(alarms: DataFrame, path: str) -> None:
    """Store the alarm table partitioned by day."""
    write_parquet(alarms, path, ["timepartition"])


def distinct_alarm_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host, each alarm code with its count and first/last time."""
    alarms = load_alarms(spark, data_dir)
    alarms = alarms.filter(F.col("label").isNotNull() & (F.col("label") != "")
                           & F.col("ip").isNotNull() & (F.col("ip") != ""))
    return alarms.groupBy("ip", "label").agg(F.count(F.lit(1)).alias("n_alarms"),
                                             F.min("time").alias("first_time"), F.max("time").alias("last_time"))


# ---- timeline and windows ------------------------------------------------

def timeline(spark: SparkSession, data_dir: str, day_from: str | None = None,
             day_to: str | None = None) -> DataFrame:
    logs = read_table(spark, data_dir, "labelled_logs", ["ip", "event_time", "label", "timepartition"])
    alarms = load_alarms(spark, data_dir)
    return merge_events(timeline_events(logs, "event_time", "label", "ip", day_from, day_to),
                        timeline_events(alarms, "time", "label", "ip", day_from, day_to))


def merged_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct log and alarm events per host in one timeline."""
    return timeline(spark, data_dir).select("ip", "time", "label", "source")


def sliding_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-minute windows every 10 minutes holding several labels and an alarm."""
    return transactions(timeline(spark, data_dir), WINDOW_MINUTES, STEP_MINUTES)


def tumbling_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-to-back 30-minute windows holding several labels and an alarm."""
    return transactions(timeline(spark, data_dir), WINDOW_MINUTES, WINDOW_MINUTES)


# ---- per-host mining -------------------------------------------------------

def mine_fp_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host, the prefix tree of its alarm windows."""
    return M.fp_tree(sliding_transactions(spark, data_dir), ["window_start"], key="ip")


def write_fp_trees(tree: DataFrame, path: str) -> None:
    """One tree folder and one root-to-leaf path text folder per host."""
    write_parquet(tree, f"{path}/tree", ["ip"])
    (M.fp_paths(tree, key="ip").select("ip", "path_text")
     .write.mode("errorifexists").partitionBy("ip").text(f"{path}/paths"))


def _host_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    return (timeline(spark, data_dir).filter(F.col("source") == "alarm")
            .select("ip", F.col("label").alias("alarm")).distinct())


def alarm_label_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host, how strongly each log label goes with each alarm code in the same alarm window."""
    return M.item_pairs(sliding_transactions(spark, data_dir), _host_alarms(spark, data_dir), "ip")


def alarm_label_sets(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Per host and alarm, the ``k`` closed sets of log labels most often seen with it, rated as rules that predict it."""
    return alarm_sets(sliding_transactions(spark, data_dir), _host_alarms(spark, data_dir), "ip", k)


def backtest_alarm_warnings(spark: SparkSession, data_dir: str, cut: str = "2026-03-23 00:00:00", min_confidence: float = 0.5,
                            minutes: int = 30) -> DataFrame:
    """Per host and alarm: how the warnings of rules learned before ``cut`` fare on the events from then on.

    A label that a rule ties to an alarm warns of it.  The warning comes true
    if the host raises the alarm within ``minutes`` after it, and that alarm
    was then foreseen.  Both are semi-joins on host, alarm and time slot, so a
    burst of warnings before a burst of alarms isn't paired off.
    """
    work_dir(spark)
    events = timeline(spark, data_dir).checkpoint(eager=True)
    past, later = events.filter(F.col("time") < F.lit(cut).cast("timestamp_ntz")), events.filter(F.col("time") >= F.lit(cut).cast("timestamp_ntz"))
    known = past.filter(F.col("source") == "alarm").select("ip", F.col("label").alias("alarm")).distinct()
    rules = (M.item_pairs(transactions(past, WINDOW_MINUTES, STEP_MINUTES), known, "ip")
             .filter(F.col("confidence") >= min_confidence).select("ip", "label", "alarm").checkpoint(eager=True))

    slot = F.floor(F.expr("timestampdiff(SECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', time)") / (60 * minutes))
    keys = ["ip", "alarm"]
    warnings = (later.filter(F.col("source") == "log").join(rules, ["ip", "label"]).groupBy(*keys, "time").agg(F.count(F.lit(1)).alias("n"))
                .withColumn("slot", slot).checkpoint(eager=True))
    alarms = later.filter(F.col("source") == "alarm").select("ip", F.col("label").alias("alarm"), "time").withColumn("slot", slot)

    def met(rows: DataFrame, others: DataFrame, slots: list, in_time) -> DataFrame:
        others = others.select(*keys, F.col("time").alias("other"), F.explode(F.array(*slots)).alias("slot"))
        same = [rows[c] == others[c] for c in (*keys, "slot")]
        return rows.join(others, [*same, in_time(rows["time"], others["other"])], "left_semi")

    reach = F.make_dt_interval(mins=F.lit(minutes))
    true = met(warnings, alarms, [F.col("slot"), F.col("slot") - 1], lambda t, a: (t < a) & (a <= t + reach))
    foreseen = met(alarms, warnings, [F.col("slot"), F.col("slot") + 1], lambda a, t: (t < a) & (a <= t + reach))
    one = F.lit(1).alias("n")
    counts = ["n_rules", "n_warnings", "n_true", "n_alarms", "n_foreseen"]
    parts = [rules.select(*keys, one), warnings.select(*keys, "n"), true.select(*keys, "n"), alarms.select(*keys, one), foreseen.select(*keys, one)]
    rows = None
    for name, part in zip(counts, parts):
        part = part.groupBy(*keys).agg(F.sum("n").cast("long").alias("n")).select(*keys, *[(F.col("n") if c == name else F.lit(0)).alias(c) for c in counts])
        rows = part if rows is None else rows.unionByName(part)
    total = rows.groupBy(*keys).agg(*[F.sum(c).cast("long").alias(c) for c in counts])
    return total.select(*keys, *counts, F.try_divide("n_true", "n_warnings").alias("precision"), F.try_divide("n_foreseen", "n_alarms").alias("recall"))


# ---- item baskets --------------------------------------------------------

def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comma-separated baskets as sorted distinct item arrays."""
    return X.read_transactions(read_table(spark, data_dir, "transaction_lines"))


def frequent_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items of the baskets with their counts and rank."""
    return M.frequent_items(read_transactions(spark, data_dir), min_count=1)


def fp_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prefix-tree node counts of the baskets."""
    return M.fp_tree(read_transactions(spark, data_dir), ["line_id"]).drop("is_leaf")


def fp_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root-to-leaf branches of the baskets' prefix tree."""
    return M.fp_paths(M.fp_tree(read_transactions(spark, data_dir), ["line_id"]))


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item sets in at least 5% of the baskets."""
    return M.frequent_itemsets(read_transactions(spark, data_dir), BASKET_SUPPORT)


def first_itemset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent itemset (ties: more items, then smaller items)."""
    return (frequent_itemsets(spark, data_dir)
            .orderBy(F.desc("freq"), F.desc(F.size("items")), F.asc("items")).limit(1))


def mine_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rules of the baskets' frequent itemsets, any-size consequent."""
    tx = read_transactions(spark, data_dir)
    n = tx.agg(F.count(F.lit(1)).alias("n_transactions"))
    itemsets = M.frequent_itemsets(tx, BASKET_SUPPORT).join(F.broadcast(n), how="inner")
    return M.association_rules(itemsets, MIN_CONFIDENCE)


def write_rules(itemsets: DataFrame, rules: DataFrame, path: str) -> None:
    """Itemsets as Parquet; rules as tab-separated text lhs, rhs, support, confidence, lift."""
    write_parquet(itemsets, f"{path}/itemsets")
    export_text(rules.select(F.array_join("antecedent", ",").alias("lhs"), F.array_join("consequent", ",").alias("rhs"),
                             "support", "confidence", "lift"), f"{path}/rules", "\t")


def log_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline counts: raw rows, distinct ids, feature labels, alarm windows."""
    logs = read_table(spark, data_dir, "raw_logs", ["log_id"]).agg(
        F.count(F.lit(1)).alias("n_logs"), F.countDistinct("log_id").alias("n_distinct_ids"))
    feats = read_table(spark, data_dir, "feature_library", ["label"]).agg(F.count(F.lit(1)).alias("n_features"))
    windows = sliding_transactions(spark, data_dir).agg(F.count(F.lit(1)).alias("n_transactions"))
    return (logs.join(F.broadcast(feats), how="inner").join(F.broadcast(windows), how="inner")
            .select(*[F.col(c).cast("bigint") for c in ["n_logs", "n_distinct_ids", "n_features", "n_transactions"]]))


# ---- reference SQL (DuckDB, tables as views by name) ----------------------

_ALARM_FIELDS = "string_split_regex(line, '[ \t]')"

ALARM_TEXT_FIELDS_SQL = f"""
SELECT file_name, line_no,
       CASE WHEN {_ALARM_FIELDS}[2] IS NOT NULL THEN {_ALARM_FIELDS}[1] || ' ' || {_ALARM_FIELDS}[2] END AS time,
       {_ALARM_FIELDS}[3] AS f1, {_ALARM_FIELDS}[4] AS f2, {_ALARM_FIELDS}[5] AS f3
FROM alarm_lines
"""

ALARM_ROWS_SQL = f"""
WITH s AS (SELECT file_name, line_no, {_ALARM_FIELDS} AS p FROM alarm_lines)
SELECT file_name, line_no, p[1] || ' ' || split_part(p[2], ',', 1) AS time,
       TRY_CAST(p[3] AS BIGINT) AS alarm_no, nullif(p[4], '') AS label, p[5] AS ip, p[1] AS timepartition
FROM s WHERE regexp_full_match(p[1], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
"""

ALARM_CODES_PER_HOST_SQL = f"""
WITH a AS ({ALARM_ROWS_SQL})
SELECT ip, label, count(*) AS n_alarms, min(time) AS first_time, max(time) AS last_time
FROM a WHERE label IS NOT NULL AND label <> '' AND ip IS NOT NULL AND ip <> ''
GROUP BY ip, label
"""

MERGED_EVENTS_SQL = f"""
WITH a AS ({ALARM_ROWS_SQL}),
logs AS (
  SELECT DISTINCT ip, CAST(event_time AS TIMESTAMP) AS time, label FROM labelled_logs
  WHERE ip <> '' AND label <> '' AND regexp_full_match(event_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
    AND try_strptime(event_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL),
alarms AS (
  SELECT DISTINCT ip, CAST(time AS TIMESTAMP) AS time, label FROM a
  WHERE ip <> '' AND label <> '' AND regexp_full_match(time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
    AND try_strptime(time, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
SELECT ip, time, label, 'log' AS source FROM logs
UNION ALL
SELECT ip, time, label, 'alarm' AS source FROM alarms
"""


def alarm_windows_sql(size_minutes: int, step_minutes: int) -> str:
    """Windows by brute force: every window start of every host, checked."""
    size, step = size_minutes * 60, step_minutes * 60
    return f"""
WITH m AS ({MERGED_EVENTS_SQL}),
b AS (SELECT ip, min(time) AS t0, max(time) AS tl FROM m GROUP BY ip),
w AS (SELECT b.ip, b.t0 + to_seconds(k * {step}) AS ws
      FROM b, range(0, CAST(ceil(epoch(b.tl - b.t0) / {step}) AS BIGINT)) r(k)),
al AS (SELECT DISTINCT ip, label FROM m WHERE source = 'alarm'),
x AS (SELECT w.ip, w.ws, list_sort(list(DISTINCT m.label)) AS items,
             bool_or(al.label IS NOT NULL) AS has_alarm
      FROM w JOIN m ON m.ip = w.ip AND m.time >= w.ws AND m.time < w.ws + to_seconds({size})
      LEFT JOIN al ON al.ip = m.ip AND al.label = m.label
      GROUP BY w.ip, w.ws)
SELECT ip, ws AS window_start, ws + to_seconds({size}) AS window_end, items
FROM x WHERE len(items) > 1 AND has_alarm
"""


SLIDING_WINDOWS_SQL = alarm_windows_sql(WINDOW_MINUTES, STEP_MINUTES)
TUMBLING_WINDOWS_SQL = alarm_windows_sql(WINDOW_MINUTES, WINDOW_MINUTES)

BASKETS_SQL = """
WITH s AS (SELECT line_id,
                  list_sort(list_distinct(list_filter(list_transform(string_split(line, ','), lambda x: trim(x)),
                                                      lambda x: x <> ''))) AS items
           FROM transaction_lines)
SELECT line_id, items, len(items) AS n_items FROM s WHERE len(items) > 0
"""

BASKET_ITEM_RANKS_SQL = f"""
WITH t AS ({BASKETS_SQL}),
c AS (SELECT item, count(*) AS count FROM (SELECT unnest(items) AS item FROM t) GROUP BY item)
SELECT item, count, CAST(row_number() OVER (ORDER BY count DESC, item) AS INTEGER) AS rank FROM c
"""
