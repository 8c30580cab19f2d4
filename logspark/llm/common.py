"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logspark.session import new_subdir

# The white space that separates words: space, tab, LF, VT, FF, CR.
# bytes.split() and str patterns below all use exactly these.
WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"


def written(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """``df`` written once as Parquet to the shared work folder and read again.

    Later steps neither recompute it nor depend on the executor that made it,
    and the planner knows its true size, so it broadcasts it only when small.
    """
    path = f"{new_subdir(df.sparkSession, name)}/rows"
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.parquet(path)


def packed(values: np.ndarray) -> bytes:
    """Whole numbers, compressed: all lowest bytes first, then all second ones, and so on."""
    return zstandard.compress(values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T).view("<u8").ravel()


def local_components(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For points 0..n-1 joined by the pairs (left, right): each point's smallest reachable point."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def word_count(text) -> Column:
    """Number of words in a text column; null counts as an empty text."""
    trimmed = F.regexp_replace(F.coalesce(text, F.lit("")), f"^{GAP}|{GAP}$", "")
    return F.when(trimmed == "", F.lit(0)).otherwise(F.size(F.split(trimmed, GAP))).cast("long")


def in_parts(batches: Iterator[pd.DataFrame], column: str, chars: int = 1 << 20) -> Iterator[pd.DataFrame]:
    """The rows of ``batches`` in parts of about ``chars`` characters of ``column``, to bound what a step holds at once."""
    for batch in batches:
        if len(batch):
            number = (batch[column].str.len().fillna(0).cumsum() // chars).to_numpy()
            for rows in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(number)) + 1):
                yield batch.iloc[rows]
