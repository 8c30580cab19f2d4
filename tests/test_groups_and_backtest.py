"""Growing message groups, the group report and the test of alarm rules, on rows made up for the tests."""

import datetime
import random
from collections import defaultdict

from logspark.functions import tokens as T
from logspark.plans import label, mine

WORDS = "disk fan link port node cable switch power voltage relay".split()


def groups_of(rows):
    found = defaultdict(set)
    for r in rows:
        found[r[1]].add(r[0])
    return sorted(map(sorted, found.values()))


def test_warnings_are_held_against_later_alarms(spark, small_dir):
    cut, half_hour = datetime.datetime(2026, 3, 23), datetime.timedelta(minutes=30)
    events = mine.timeline(spark, small_dir).collect()
    past = spark.createDataFrame([tuple(r) for r in events if r.time < cut], mine.timeline(spark, small_dir).schema)
    known = past.filter("source = 'alarm'").selectExpr("ip", "label as alarm").distinct()
    rules = [(r.ip, r.label, r.alarm) for r in mine.M.item_pairs(mine.transactions(past), known, "ip").collect() if r.confidence >= 0.5]
    later = [r for r in events if r.time >= cut]
    expected = {}
    for key in {(ip, a) for ip, _, a in rules} | {(r.ip, r.label) for r in later if r.source == "alarm"}:
        own = {x for ip, x, a in rules if (ip, a) == key}
        warned = [r.time for r in later if r.source == "log" and r.ip == key[0] and r.label in own]
        raised = [r.time for r in later if r.source == "alarm" and (r.ip, r.label) == key]
        true = sum(any(t < a <= t + half_hour for a in raised) for t in warned)
        foreseen = sum(any(t < a <= t + half_hour for t in warned) for a in raised)
        expected[key] = (len(own), len(warned), true, len(raised), foreseen, true / len(warned) if warned else None, foreseen / len(raised) if raised else None)
    got = mine.backtest_alarm_warnings(spark, small_dir).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got} == expected and len(got) == len(expected)
