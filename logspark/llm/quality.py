"""Quality rules judged per document and per host.

Texts are measured with SQL functions only.  Each host's rate of rule
failures is shrunk towards the rate of all hosts by a beta prior fitted to
them, so a host with two bad pages out of two is not condemned, and one with
thousands is.  Documents of condemned hosts are rejected with the documents
that fail by themselves.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logspark.llm.common import GAP, written

WINDOW = 8
SYMBOLS = "[^#*$%&|<>]+"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, even where ``use`` names it inside a lambda."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _covered(hashes: Column) -> Column:
    """Words inside windows whose hash occurs twice or more; ``hashes``: one per window start."""
    def starts(ranked: Column) -> Column:
        def repeated(x, i):
            before = F.when(i > 0, F.get(ranked, i - 1)["h"] == x["h"])
            after = F.get(ranked, i + 1)["h"] == x["h"]
            return F.coalesce(before, F.lit(False)) | F.coalesce(after, F.lit(False))
        return F.array_sort(F.transform(F.filter(ranked, repeated), lambda x: x["i"]))

    def total(at: Column) -> Column:
        gaps = F.transform(at, lambda s, i: F.least(F.coalesce(F.get(at, i + 1) - s, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(gaps, F.lit(0), lambda a, b: a + b)

    ranked = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return bind(bind(ranked, starts), total)


def measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words (all long).

    Null texts count as empty.  Windows are compared by 64-bit hash.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.filter(F.split(text, GAP), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

    def repeats(hashes: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(1), F.size(hashes) - (WINDOW - 1)),
                              lambda i: F.xxhash64(F.slice(hashes, i, WINDOW)))
        return F.when(F.size(hashes) <= WINDOW, 0).otherwise(
            bind(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(_covered(w))))

    found = bind(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        bind(F.transform(w, lambda x: F.xxhash64(x)), repeats).cast("long").alias("n_repeat_words")))
    duplicate_lines = bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
    return (docs.withColumn("_found", found)
            .withColumn("n_symbols", F.length(F.regexp_replace(text, SYMBOLS, "")).cast("long"))
            .withColumn("n_dup_lines", duplicate_lines.cast("long"))
            .select("*", "_found.*").drop("_found"))


def base_failed() -> Column:
    """Too few words, or more than 30 % of them in repeated passages."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def host_rates(judged: DataFrame, host_col: str, failed_col: str) -> DataFrame:
    """(host, n, failures, rate): each host's failure rate shrunk by a beta prior.

    The prior's mean is the failure rate of all documents and its weight comes
    from the spread of the hosts' own rates (method of moments): alike hosts
    give a heavy prior.  With one host, or no spread, the weight is its
    largest value of 1000 documents.
    """
    hosts = judged.filter(F.col(host_col).isNotNull()).groupBy(F.col(host_col).alias("host")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col(failed_col).cast("long")).alias("failures"))
    own = F.col("failures") / F.col("n")
    spread = hosts.agg((F.sum("failures") / F.sum("n")).alias("m"), F.var_samp(own).alias("v"),
                       F.avg(1 / F.col("n")).alias("inv"))
    # Var(own rate) = m(1-m) * (1/n + (1 - 1/n) / (weight + 1)), averaged over hosts.
    share = (F.col("v") / (F.col("m") * (1 - F.col("m"))) - F.col("inv")) / (1 - F.col("inv"))
    weight = F.least(F.lit(1000.0), F.greatest(F.lit(1.0), F.coalesce(F.when(share > 0, 1 / share - 1), F.lit(1000.0))))
    prior = spread.select("m", weight.alias("weight"))
    return hosts.join(F.broadcast(prior)).select(
        "host", "n", "failures", ((F.col("failures") + F.col("weight") * F.col("m")) / (F.col("n") + F.col("weight"))).alias("rate"))


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
          worst_rate: float = 0.5) -> DataFrame:
    """(id_col, the measures, host_col, base_failed, host_rate, kept) per row of ``docs``.

    ``kept`` is false for documents that fail by themselves and for all of a
    host whose shrunk failure rate exceeds ``worst_rate``.  A null host is no
    host: its documents are judged alone.  Repeated rows count and are
    returned as often as they occur; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("_id"), F.col(host_col).alias("_host"), F.col(text_col).alias("_text"))
    judged = written(measures(rows, "_text").drop("_text").withColumn("base_failed", base_failed()), "measures")
    rates = written(host_rates(judged, "_host", "base_failed").select("host", F.col("rate").alias("host_rate")), "host-rates")
    return (judged.join(rates, F.col("_host") == F.col("host"), "left")
            .select(F.col("_id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    F.col("_host").alias(host_col), "base_failed", "host_rate",
                    (~F.col("base_failed") & (F.coalesce("host_rate", F.lit(0.0)) <= worst_rate)).alias("kept")))
