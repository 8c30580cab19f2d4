"""The sets of log labels that most often share a window with an alarm.

A set is closed when every further label makes it rarer, so the closed sets
say all there is to say about which labels occur together.  They are searched
from the most frequent down: each is extended only to rarer ones, hence ``k``
results need no more than ``k`` extensions, however many sets there are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logspark.session import ship_package


def most_frequent_closed(within: int, windows: dict[str, int], k: int) -> list[tuple[list[str], int]]:
    """The ``k`` most frequent closed label sets in the windows ``within``, each with its number of windows.

    Windows are bits: ``windows[label]`` are those that hold the label.  Equally
    frequent sets come by size, the largest first, then by their labels.
    """
    windows = {x: w & within for x, w in windows.items() if w & within}
    found, waiting = [], {within.bit_count(): {within}}  # sets, as the windows that hold them, by their number
    while waiting:
        n = max(waiting)
        level = [([x for x, w in windows.items() if w & held == held], held) for held in waiting.pop(n)]
        for items, held in sorted(((sorted(items), held) for items, held in level), key=lambda s: (-len(s[0]), s[0])):
            if items:
                found.append((items, n))
            if len(found) == k:
                return found
            for w in windows.values():
                fewer = held & w
                if fewer and fewer != held:
                    waiting.setdefault(fewer.bit_count(), set()).add(fewer)
    return found


def _window_bits(items: pd.Series) -> dict[str, int]:
    at: dict[str, list[int]] = {}
    for i, window in enumerate(items):
        for x in window:
            at.setdefault(x, []).append(i)
    found = {}
    for x, places in at.items():
        bits = np.zeros(len(items), np.uint8)
        bits[places] = 1
        found[x] = int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")
    return found


def alarm_sets(tx: DataFrame, alarms: DataFrame, key: str = "ip", k: int = 20) -> DataFrame:
    """(key, alarm, place, items, n_both, support, confidence, lift): per alarm, its ``k`` most frequent closed label sets.

    ``tx``: (key, items), one row per window; ``alarms``: the distinct (key,
    alarm) items that are alarms.  A key's windows are searched in one task:
    their number follows from the time span and the step between windows, not
    from how much the key logs, and a window holds each label once.
    """
    columns = f"{key} string, alarm string, place int, items array<string>, n_both long, support double, confidence double, lift double"

    def search(windows: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        n, codes, rows = len(windows), sorted(own["alarm"]), []
        held = _window_bits(windows["items"])
        labels = {x: w for x, w in held.items() if x not in set(codes)}
        for alarm in codes:
            if alarm not in held:
                continue
            n_alarm = held[alarm].bit_count()
            for place, (items, n_both) in enumerate(most_frequent_closed(held[alarm], labels, k), 1):
                every = labels[items[0]]
                for x in items[1:]:
                    every &= labels[x]
                confidence = n_both / every.bit_count()
                rows.append((own[key].iloc[0], alarm, place, items, n_both, n_both / n, confidence, confidence * n / n_alarm))
        return pd.DataFrame(rows, columns=[key, "alarm", "place", "items", "n_both", "support", "confidence", "lift"])

    ship_package(tx.sparkSession)
    return (tx.select(F.col(key), "items").groupBy(key).cogroup(alarms.select(key, "alarm").groupBy(key)).applyInPandas(search, columns))
