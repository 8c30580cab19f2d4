"""Lines that many documents share, dropped everywhere but in one of them.

What is known of every line is kept in levelled runs: tables of line hashes,
bucketed and sorted by hash, so that a batch meets them in merge joins without
moving them.  A new batch leaves out the lines about which it has nothing new
to say, and adds the rest as a run of its own.  Whenever a level holds
``fanout`` runs, they are merged into one of the next level, so the number of
runs grows with the logarithm of the number of batches.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logspark.llm.common import written
from logspark.llm.quality import bind
from logspark.session import new_subdir

SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
HASH = ["a", "b"]  # two 64-bit hashes of a line, so that different lines don't meet even among trillions
COMMON_LINES = 10_000
RUN_LOG = "version long, level int, run string, buckets int, columns string"


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A-Z lower-cased."""
    line = F.btrim(line, F.lit(SPACE))
    # lower() is fast but also changes letters beyond A-Z.
    return F.when(F.octet_length(line) == F.char_length(line), F.lower(line)).otherwise(F.translate(line, UPPER, LOWER))


def hashed_lines(docs: DataFrame, least_chars: int) -> DataFrame:
    """(id, version, at, a, b) for every line of ``docs`` (id, text) whose key has ``least_chars`` characters or more.

    ``version`` is the hash of the text, which tells apart texts of one id.
    """
    lines = docs.select("id", F.xxhash64("text").alias("version"), F.posexplode(F.split("text", "\n")).alias("at", "line"))
    return (lines.filter(F.char_length("line") >= least_chars).select("id", "version", "at", line_key(F.col("line")).alias("key"))
            .filter(F.char_length("key") >= least_chars)
            .select("id", "version", "at", F.xxhash64("key").alias("a"), F.xxhash64(F.lit(1), "key").alias("b")))


class LineRuns:
    """How many documents hold each line, and the largest id among them, in the folder ``path``.

    The runs are (a, b, docs, last), external tables of the session's catalog.
    The folder's log names those in force; a batch or a merge that fails
    before its entry in the log changes nothing.  Merged runs stay on disk.
    """

    def __init__(self, spark: SparkSession, path: str | None = None, least_docs: int = 3, fanout: int = 4):
        self.spark, self.path = spark, path or new_subdir(spark, "line-runs")
        self.least_docs, self.fanout = least_docs, fanout
        if path is None:
            spark.createDataFrame([], RUN_LOG).write.mode("append").parquet(f"{self.path}/log")

    def _runs(self) -> tuple[int, list]:
        """The number of the newest log entry and its runs."""
        rows = self.spark.read.schema(RUN_LOG).parquet(f"{self.path}/log")
        newest = rows.agg(F.max("version")).first()[0]
        return newest or 0, rows.filter((F.col("version") == newest) & F.col("run").isNotNull()).orderBy("level", "run").collect()

    def _table(self, run) -> DataFrame:
        if not self.spark.catalog.tableExists(run.run):
            self.spark.sql(f"CREATE TABLE {run.run} ({run.columns}) USING parquet CLUSTERED BY (a, b) SORTED BY (a, b) "
                           f"INTO {run.buckets} BUCKETS LOCATION '{self.path}/{run.run}'")
        return self.spark.table(run.run)

    def _write(self, rows: DataFrame, level: int, others: list, version: int) -> None:
        name, buckets = f"line_run_{uuid.uuid4().hex}", int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        (rows.write.bucketBy(buckets, *HASH).sortBy(*HASH).format("parquet").option("path", f"{self.path}/{name}").saveAsTable(name))
        columns = ", ".join(f"{c} {kind}" for c, kind in rows.dtypes)
        kept = [(version, *r[1:]) for r in others]
        self.spark.createDataFrame([*kept, (version, level, name, buckets, columns)], RUN_LOG).coalesce(1).write.mode("append").parquet(f"{self.path}/log")

    def _merged(self, runs: list) -> DataFrame:
        # Read as plain files: Spark 4.1 omits the shuffle over a union of bucketed tables, but doesn't read them bucket by bucket.
        rows = self.spark.read.schema(runs[0].columns).parquet(*[f"{self.path}/{r.run}" for r in runs])
        return rows.groupBy(*HASH).agg(F.sum("docs").alias("docs"), F.max("last").alias("last"))

    def add(self, lines: DataFrame) -> None:
        """Add a batch of lines (id, a, b); every document belongs to one batch only."""
        version, runs = self._runs()
        fresh = lines.select("id", *HASH).distinct().groupBy(*HASH).agg(F.count(F.lit(1)).alias("docs"), F.max("id").alias("last"))
        for run in runs:
            # Nothing changes for a line already known from enough documents, one of them with a larger id.
            known = self._table(run).filter(F.col("docs") >= self.least_docs).select(*HASH, F.col("last").alias("known_last"))
            fresh = fresh.join(known, (fresh.a == known.a) & (fresh.b == known.b) & (fresh.last <= known.known_last), "left_anti")
        self._write(fresh, 0, runs, version + 1)
        self._compact()

    def _compact(self) -> None:
        while True:
            version, runs = self._runs()
            full = next((n for n in sorted({r.level for r in runs}) if sum(r.level == n for r in runs) >= self.fanout), None)
            if full is None:
                return
            self._write(self._merged([r for r in runs if r.level == full]), full + 1, [r for r in runs if r.level != full], version + 1)

    def repeated(self) -> DataFrame:
        """(a, b, docs, last) of the lines that ``least_docs`` documents or more hold."""
        return self._merged(self._runs()[1]).filter(F.col("docs") >= self.least_docs)


def repeated_places(lines: DataFrame, repeated: DataFrame) -> DataFrame:
    """(id, version, places): the lines of each document that a document with a larger id holds as well."""
    repeated = written(repeated, "repeated-lines")
    # At most COMMON_LINES lines can each make up one part in COMMON_LINES of all
    # repeated ones.  They are broadcast; the others are too rare to crowd a task.
    total = repeated.agg(F.sum("docs")).first()[0] or 0
    is_common = F.col("docs") * COMMON_LINES > total
    common = F.broadcast(repeated.filter(is_common).select(*HASH, F.col("last").alias("common_last")))
    marked = lines.join(common, HASH, "left")
    rare = marked.filter(F.col("common_last").isNull()).drop("common_last").join(repeated.filter(~is_common).select(*HASH, "last"), HASH)
    found = (marked.filter(F.col("common_last").isNotNull()).select("id", "version", "at", F.col("common_last").alias("last"))
             .unionByName(rare.select("id", "version", "at", "last")))
    return (found.filter(~F.col("id").eqNullSafe(F.col("last"))).groupBy("id", "version").agg(F.collect_set("at").alias("places")))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_chars: int = 20,
                        least_docs: int = 3, batches: int = 4) -> DataFrame:
    """(id_col, text_col, n_lines, n_dropped) for every row of ``docs``, its text without lines that others repeat.

    Lines are compared by ``line_key``.  One of ``least_chars`` characters or
    more that stands in ``least_docs`` documents or more stays only in the
    document with the largest id, there as often as it did.  Null texts count
    as empty, which is one empty line.  Rows with one id, or without any, count
    as one document; those without an id lose a line to any that has one.
    The documents enter the runs in ``batches`` parts.  Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    lines = written(hashed_lines(docs, least_chars), "lines")
    runs = LineRuns(docs.sparkSession, least_docs=least_docs)
    for n in range(batches):
        runs.add(lines.filter(F.pmod(F.xxhash64("id"), F.lit(batches)) == n))
    places = written(repeated_places(lines, runs.repeated()), "line-places").select(F.col("id").alias("at_id"), "version", "places")
    found = docs.join(places, F.col("id").eqNullSafe(F.col("at_id")) & (F.xxhash64("text") == F.col("version")), "left")

    def without(split: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), F.col("places"))
        return F.array_join(F.transform(kept, lambda i: F.get(split, i)), "\n")
    return found.select(F.col("id").alias(id_col), F.when(F.col("places").isNull(), F.col("text"))
                        .otherwise(bind(F.split("text", "\n"), without)).alias(text_col),
                        (F.char_length("text") - F.char_length(F.replace("text", F.lit("\n"), F.lit(""))) + 1).cast("long").alias("n_lines"),
                        F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_dropped"))
