"""Secret scanning with an incremental ledger of blobs.

Every version of every file is content-addressed by the SHA-256 of its text.
The ledger is a folder of Parquet tables that remembers which (blob, rule
version) pairs were scanned and what was found.  A run scans only the pairs
the ledger lacks, each blob once however many paths hold it, appends them,
and joins the findings back to all paths.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from logspark.llm.common import written
from logspark.operators.labeling import maybe_broadcast
from logspark.session import new_subdir, ship_package


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose group ``group`` has ``least`` characters or more.

    ``version`` names the rule as it stands: change it with the rule, and the
    next run scans every blob again for this rule only.
    """

    kind: str
    version: str
    pattern: str
    group: int
    least: int
    flags: int = 0


RULES = (
    Rule("assign", "assign-1", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         2, 12, re.IGNORECASE | re.ASCII),
    Rule("access", "access-1", r"AKIA[A-Z0-9]+", 0, 18),
    # Shorter runs of hex digits fail anyway; asking for 16 at once skips them faster.
    Rule("hex", "hex-1", r"[0-9a-f]{16,}", 0, 16),
)

NEW_PART = 10  # an update has at most one new blob for so many rows
FINDING = "rule_version string, start long, stop long"


def find_spans(text: str, rules: tuple[Rule, ...]) -> list[tuple[str, int, int]]:
    """(rule version, start, end) of every secret, in code points, end exclusive."""
    return [(r.version, m.start(), m.end()) for r in rules for m in re.finditer(r.pattern, text, r.flags)
            if m.end(r.group) - m.start(r.group) >= r.least]


def _table(spark, path: str, schema: str) -> DataFrame:
    """A ledger table, or no rows where the ledger is new."""
    jvm = spark.sparkContext._jvm
    at = jvm.org.apache.hadoop.fs.Path(path)
    if at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(at):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def due_texts(texts: DataFrame, due: DataFrame, update: bool) -> DataFrame:
    """(blob, text, due) for the rows of ``due`` (path, blob, due).

    In an update few blobs are new, so their list goes to where the texts are.
    A first scan hashes both sides, which leaves the texts unsorted.
    """
    return texts.join(maybe_broadcast(due) if update else due.hint("shuffle_hash"), ["path", "blob"]).select("blob", "text", "due")


def scan(versions: DataFrame, id_col: str, text_col: str, ledger: str,
         rules: tuple[Rule, ...] = RULES) -> tuple[DataFrame, DataFrame]:
    """Bring ``ledger`` up to date and return (paths, findings).

    ``paths``: (path, blob), one row per row of ``versions``, a null text
    counting as empty.  ``findings``: (blob, rule_version, start, stop) of the
    given rules for every blob the ledger knows.  A path may hold several
    texts, and a null id is a path like any other.  Repeated rows and other
    columns do no harm.  A run
    that dies before its last write leaves pairs unmarked, and the next run
    scans them again; findings are distinct, so that repeats nothing.
    """
    spark = versions.sparkSession
    body = F.coalesce(F.col(text_col), F.lit(""))
    paths = written(versions.select(F.col(id_col).alias("path"), F.unhex(F.sha2(body, 256)).alias("blob")), "paths")
    blobs = paths.groupBy("blob").agg(F.min("path").alias("path"))  # null only where no row has an id
    wanted = spark.createDataFrame([(r.version,) for r in rules], "rule_version string")
    seen = _table(spark, f"{ledger}/scanned", "blob binary, rule_version string")
    due = written(blobs.join(F.broadcast(wanted)).join(seen, ["blob", "rule_version"], "left_anti")
                  .groupBy("blob", "path").agg(F.collect_set("rule_version").alias("due")), "due")

    @F.pandas_udf("array<struct<rule_version:string,start:long,stop:long>>")
    def spans(texts: pd.Series, dues: pd.Series) -> pd.Series:
        return pd.Series([[{"rule_version": v, "start": a, "stop": b} for v, a, b in
                           find_spans(text, tuple(r for r in rules if r.version in set(names)))]
                          for text, names in zip(texts, dues)])

    ship_package(spark)
    texts = versions.select(F.col(id_col).alias("path"), F.unhex(F.sha2(body, 256)).alias("blob"), body.alias("text"))
    named = due_texts(texts, due, due.count() * NEW_PART <= paths.count())
    # Many rows without an id can hold one text, so one copy is picked before the join.
    unnamed = (texts.filter(F.col("path").isNull()).select("blob", "text").dropDuplicates(["blob"])
               .join(due.filter(F.col("path").isNull()).select("blob", "due"), "blob"))
    found = (named.unionByName(unnamed)
             .select("blob", F.explode(spans("text", "due")).alias("f")).select("blob", "f.*").distinct())
    found.write.mode("append").parquet(f"{ledger}/findings")
    due.select("blob", F.explode("due").alias("rule_version")).write.mode("append").parquet(f"{ledger}/scanned")
    findings = (_table(spark, f"{ledger}/findings", f"blob binary, {FINDING}")
                .join(F.broadcast(wanted), "rule_version").distinct())
    return paths, findings


def span_lists(findings: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(blob, spans): each blob's findings as (start, rank, stop, kind), by start and then rule order.

    A row holds the secrets of one text, as the text itself does.
    """
    order = findings.sparkSession.createDataFrame([(r.version, i, r.kind) for i, r in enumerate(rules)],
                                                  "rule_version string, rank int, kind string")
    return (findings.join(F.broadcast(order), "rule_version").groupBy("blob")
            .agg(F.array_sort(F.collect_list(F.struct("start", "rank", "stop", "kind"))).alias("spans")))


def new_ledger(spark) -> str:
    """A fresh ledger in the shared work folder."""
    return new_subdir(spark, "secret-ledger")


@F.pandas_udf(StringType())
def _masked(texts: pd.Series, spans: pd.Series) -> pd.Series:
    out = []
    for text, found in zip(texts, spans):
        if text is not None and found is not None and len(found):
            parts, at = [], 0
            for s in found:
                if s["start"] >= at:
                    parts += [text[at:s["start"]], f"[{s['kind']}]"]
                at = max(at, s["stop"])
            text = "".join(parts) + text[at:]
        out.append(text)
    return pd.Series(out)


def mask_secrets(docs: DataFrame, ledger: str, text_col: str = "text", length_col: str | None = None,
                 rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with every secret replaced by its kind in brackets; other texts stay as they are.

    Each text's blob is looked up in an up-to-date ``ledger``.  ``length_col``
    is set to the new text's length where the text changed.  All rows and
    columns stay, repeated rows and null texts included.
    """
    lists = written(span_lists(_table(docs.sparkSession, f"{ledger}/findings", f"blob binary, {FINDING}"), rules), "span-lists")
    ship_package(docs.sparkSession)
    # The row stays in one column, so that no name of its own can clash.
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    # Texts without secrets don't go to Python.
    found = (rows.join(maybe_broadcast(lists), F.unhex(F.sha2("text", 256)) == F.col("blob"), "left")
             .select("row", "text", _masked(F.when(F.col("spans").isNotNull(), F.col("text")), "spans").alias("masked")))
    new = {text_col: F.coalesce("masked", "text")}
    if length_col:
        new[length_col] = F.when(F.col("masked").isNull(), F.col("row")[length_col]).otherwise(F.length("masked").cast(docs.schema[length_col].dataType))
    return found.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
