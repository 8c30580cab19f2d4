"""Message-level operators: cleaned tokens, distinct messages, groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logspark.functions import tokens as T


def with_clean_tokens(df: DataFrame, message: str = "message", out: str = "tokens", **opts) -> DataFrame:
    return df.withColumn(out, T.clean_tokens(message, **opts))


def non_empty(tokens: str = "tokens"):
    return F.col(tokens).isNotNull() & (F.size(tokens) > 0)


def distinct_messages(df: DataFrame, tokens: str = "tokens") -> DataFrame:
    """Distinct non-empty token arrays with their length and row count.

    The count is a map-side partial aggregate, so a message kind holding a
    large share of the rows costs one row per partition before the shuffle.
    """
    return (df.filter(non_empty(tokens)).groupBy(tokens)
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .withColumn("n_tokens", F.size(tokens)))


def group_messages(df: DataFrame, id_col: str = "log_id", tokens: str = "tokens") -> DataFrame:
    """Rows with identical token arrays: distinct ids (ascending) and row count."""
    return (df.filter(non_empty(tokens)).groupBy(tokens)
            .agg(F.array_sort(F.collect_set(id_col)).alias(f"{id_col}s"),
                 F.count(F.lit(1)).alias("n_rows")))


def message_text(tokens: str = "tokens"):
    """A cleaned message written as its tokens joined by single spaces."""
    return T.join_tokens(tokens)
