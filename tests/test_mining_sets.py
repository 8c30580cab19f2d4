"""Closed label sets and prefix trees of small random windows, against plain versions."""

import random
from itertools import combinations
from logspark.operators.closed_sets import alarm_sets
from logspark.plans import mine

LABELS, ALARMS = ["L_1", "L_10", "L_2", "Warning", "é"], ["A", "B", "C"]


def windows_of(rng, n):
    return [sorted({x for x in LABELS if rng.random() < 0.6} | {x for x in ALARMS[:2] if rng.random() < 0.4}) for _ in range(n)]


def slow_sets(windows, k):
    found = []
    for alarm in ALARMS:
        held = [set(w) for w in windows if alarm in w]
        n_both = {x: sum(set(x) <= w for w in held) for r in range(1, 6) for x in combinations(sorted(LABELS), r)}
        closed = [(x, n) for x, n in n_both.items() if n and all(sum({*x, y} <= w for w in held) < n for y in LABELS if y not in x)]
        for place, (x, n) in enumerate(sorted(closed, key=lambda s: (-s[1], -len(s[0]), s[0]))[:k], 1):
            confidence = n / sum(set(x) <= set(w) for w in windows)
            found.append((alarm, place, list(x), n, n / len(windows), confidence, confidence * len(windows) / len(held)))
    return found


def test_alarm_sets_match_all_subsets(spark):
    rng = random.Random(8)
    hosts = {f"10.0.0.{i}": windows_of(rng, n) for i, n in enumerate([1, 3, 9, 40, 90])} | {"same": [["A", "L_1", "L_2"]] * 9}
    tx = spark.createDataFrame([(ip, w) for ip, ws in hosts.items() for w in ws], "ip string, items array<string>")
    alarms = spark.createDataFrame([(ip, a) for ip in hosts for a in ALARMS], "ip string, alarm string")
    for k in (4, 20):
        got = alarm_sets(tx, alarms, "ip", k).orderBy("ip", "alarm", "place").collect()
        assert [tuple(r) for r in got] == [(ip, *row) for ip in sorted(hosts) for row in slow_sets(hosts[ip], k)]
