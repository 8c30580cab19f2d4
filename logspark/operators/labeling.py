"""Labelling log rows against a feature library.

Both labellers work on distinct token arrays, which are far fewer than log
rows (logs repeat their templates), and join the labels back to the rows.
The feature library is small and fixed-size; it is broadcast only after its
row count and size are checked, otherwise the joins shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logspark.functions.tokens import feature_tokens
from logspark.session import new_subdir
from logspark.sinks.files import write_parquet

MATCH_RATE = 0.5
BROADCAST_MAX_ROWS = 200_000


BROADCAST_MAX_BYTES = 64 << 20


def maybe_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                    max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Hint a broadcast only when the table is proven small.

    One aggregate measures the rows and the text length of every column
    (arrays and structs as their string form, a close stand-in for their
    size); above either limit the join is left to shuffle.
    """
    length = sum((F.coalesce(F.length(F.col(c).cast("string")), F.lit(0)) for c in df.columns), F.lit(0))
    stats = df.agg(F.count(F.lit(1)).alias("n"), F.sum(length).alias("b")).first()
    small = stats["n"] <= max_rows and (stats["b"] or 0) <= max_bytes
    return F.broadcast(df) if small else df


def library_tokens(features: DataFrame, label: str = "label", feature: str = "feature") -> DataFrame:
    """(label, ftokens, flen): signature tokens split on single spaces."""
    return (features.select(F.col(label).alias("label"), feature_tokens(feature).alias("ftokens"))
            .withColumn("flen", F.size("ftokens")))


def feature_index(features: DataFrame) -> DataFrame:
    """(token, label, n, feature_len): inverted index of the signatures."""
    lib = library_tokens(features)
    return (lib.select("label", "flen", F.explode("ftokens").alias("token"))
            .groupBy("token", "label").agg(F.count(F.lit(1)).alias("n"), F.first("flen").alias("feature_len"))
            .select("token", "label", F.col("n").cast("bigint"), F.col("feature_len").cast("bigint")))


def is_subsequence(needle, haystack):
    """Native check that array ``needle`` is a subsequence of ``haystack``.

    Walks the needle keeping the position of the last match; each step
    searches only the rest of the haystack.
    """
    hay = F.col(haystack) if isinstance(haystack, str) else haystack

    def step(acc, tok):
        rest = F.slice(hay, (acc + 1).cast("int"), F.greatest(F.size(hay), F.lit(1)))
        pos = F.array_position(rest, tok)
        return F.when(acc < 0, F.lit(-1).cast("long")).when(pos > 0, acc + pos).otherwise(F.lit(-1).cast("long"))

    return F.aggregate(F.col(needle) if isinstance(needle, str) else needle, F.lit(0).cast("long"), step) >= 0


def containment_labels(arrays: DataFrame, features: DataFrame, tokens: str = "tokens") -> DataFrame:
    """(tokens, label) for distinct token arrays by signature containment.

    A signature matches when it is a subsequence of the tokens; the longest
    match wins, ties to the smallest label; no match gives ''.  Candidates
    come from an equi-join on each signature's rarest token (fewest
    signatures hold it), so only plausible signatures are checked.
    """
    lib = library_tokens(features).filter(F.col("flen") > 0)
    df_tok = (lib.select("label", F.explode(F.array_distinct("ftokens")).alias("tok"))
              .groupBy("tok").agg(F.count(F.lit(1)).alias("_df")))
    anchored = (lib.select("label", "ftokens", "flen", F.explode(F.array_distinct("ftokens")).alias("tok"))
                .join(df_tok, "tok")
                .withColumn("_r", F.row_number().over(Window.partitionBy("label").orderBy("_df", "tok")))
                .filter(F.col("_r") == 1).drop("_r", "_df"))
    anchored = maybe_broadcast(anchored)
    rows = arrays.select(tokens).filter(F.col(tokens).isNotNull() & (F.size(tokens) > 0)).distinct()
    cands = (rows.select(tokens, F.explode(F.array_distinct(tokens)).alias("tok"))
             .join(anchored, "tok")
             .filter(is_subsequence("ftokens", tokens)))
    best = cands.groupBy(tokens).agg(F.min(F.struct((-F.col("flen")).alias("nl"), F.col("label"))).alias("_b"))
    return (rows.join(best, tokens, "left")
            .select(tokens, F.coalesce(F.col("_b.label"), F.lit("")).alias("label")))


def label_by_containment(df: DataFrame, features: DataFrame, tokens: str = "tokens") -> DataFrame:
    """Add ``label`` to every row: 'notag' for null/empty tokens, else the
    longest contained signature, '' when none.

    The rows are stored once with their tokens, as cleaning is most of the
    work, and the distinct arrays are labelled.  Rows then find their label by
    a hash of their tokens, so long arrays are neither moved nor compared.
    """
    path = f"{new_subdir(df.sparkSession, 'tokens')}/rows"
    write_parquet(df, path)
    df = df.sparkSession.read.schema(df.schema).parquet(path)
    arrays = df.select(tokens).distinct().checkpoint(eager=True)
    empty = arrays.filter(F.col(tokens).isNull() | (F.size(tokens) == 0)).withColumn("label", F.lit("notag"))
    labels = containment_labels(arrays, features, tokens).unionByName(empty).checkpoint(eager=True)
    return _with_labels(df, labels, tokens)


def _with_labels(df: DataFrame, labels: DataFrame, tokens: str) -> DataFrame:
    """``df`` with the label that ``labels`` (tokens, label) has for each row's tokens.

    Arrays of different labels never share a hash: where two would, all are
    hashed with another salt.  Null and empty arrays share theirs.
    """
    salt = 0
    while True:
        key = F.xxhash64(F.lit(salt), F.col(tokens)).alias("_key")
        found = labels.groupBy(key).agg(F.min("label").alias("label"), F.max("label").alias("_other"))
        if found.filter(F.col("label") != F.col("_other")).isEmpty():
            break
        salt += 1
    return df.select("*", key).join(maybe_broadcast(found.drop("_other")), "_key", "left").drop("_key")


def vote_index(features: DataFrame) -> DataFrame:
    """(label, flen, tok): each signature's distinct tokens, broadcast when
    proven small.  Build it once and pass it to every batch that votes."""
    lib = library_tokens(features)
    return maybe_broadcast(lib.select("label", "flen", F.explode(F.array_distinct("ftokens")).alias("tok")))


def vote_labels(arrays: DataFrame, features: DataFrame | None, match_rate: float = MATCH_RATE,
                tokens: str = "tokens", index: DataFrame | None = None) -> DataFrame:
    """(tokens, label) for distinct token arrays by token votes.

    hits(L) = token occurrences of the row that are in set(signature L);
    rate = hits / |signature| (repeats counted, so it may exceed 1).  Keep
    the labels with most hits, then highest rate; one left with rate >=
    match_rate gives the label, several give 'Warning', otherwise 'NoTag'.
    ``index`` (from ``vote_index``) replaces ``features`` when given.
    """
    index = index if index is not None else vote_index(features)
    rows = arrays.select(tokens).filter(F.col(tokens).isNotNull() & (F.size(tokens) > 0)).distinct()
    hits = (rows.select(tokens, F.explode(tokens).alias("tok"))
            .join(index, "tok")
            .groupBy(tokens, "label", "flen").agg(F.count(F.lit(1)).alias("hits"))
            .withColumn("rate", F.col("hits") / F.col("flen")))
    w = Window.partitionBy(tokens).orderBy(F.desc("hits"), F.desc("rate"))
    top = hits.withColumn("_rk", F.rank().over(w)).filter(F.col("_rk") == 1)
    decided = (top.groupBy(tokens).agg(F.count(F.lit(1)).alias("_n"), F.min("label").alias("_l"),
                                       F.first("rate").alias("_rate"))
               .select(tokens, F.when(F.col("_rate") < F.lit(float(match_rate)), F.lit("NoTag"))
                       .when(F.col("_n") > 1, F.lit("Warning")).otherwise(F.col("_l")).alias("label")))
    return rows.join(decided, tokens, "left").select(tokens, F.coalesce("label", F.lit("NoTag")).alias("label"))


def label_by_votes(df: DataFrame, features: DataFrame | None, match_rate: float = MATCH_RATE,
                   tokens: str = "tokens", index: DataFrame | None = None) -> DataFrame:
    """Add the vote ``label`` to every row; null or empty tokens give 'NoTag'."""
    labels = vote_labels(df, features, match_rate, tokens, index)
    return (df.join(labels, tokens, "left")
            .withColumn("label", F.coalesce("label", F.lit("NoTag"))))


def route_of(label):
    """'warning' for Warning, 'notag' for NoTag, else 'label' (case-sensitive)."""
    c = F.col(label) if isinstance(label, str) else label
    return (F.when(c.eqNullSafe(F.lit("Warning")), F.lit("warning"))
            .when(c.eqNullSafe(F.lit("NoTag")), F.lit("notag")).otherwise(F.lit("label")))
