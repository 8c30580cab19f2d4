"""Whole jobs on small tables made up for the tests."""

import datetime
import os
import random
import re

import pytest
from pyspark.sql import functions as F
from logspark.plans import label, logs, mine, parse

RAW = "log_id long, event_time string, ip string, message string, timepartition string"
LABELLED = "log_id long, label string, event_time string, ip string, message string, timepartition string"
DAY = "2026-03-02"


@pytest.fixture
def store(spark, tmp_path):
    """Writes tables to a new folder: store(raw_logs=[...], ...)."""
    schemas = {"raw_logs": RAW, "labelled_logs": LABELLED, "feature_library": "label string, feature string, doc_ids string",
               "alarm_lines": "file_name string, line_no long, line string", "transaction_lines": "line_id long, line string",
               "program_log_lines": "file_name string, line_no long, line string",
               "center_log_lines": "file_name string, line_no long, raw_line binary"}

    def write(**tables):
        for name, rows in tables.items():
            spark.createDataFrame(rows, schemas[name]).coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)
    return write


def raw(log_id, message, ip="10.0.0.1", time=f"{DAY} 10:00:00"):
    return (log_id, time, ip, message, DAY)


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def is_subsequence(short, long):
    rest = iter(long)
    return all(x in rest for x in short)


def test_a_row_has_the_group_of_its_own_message(spark, store):
    path = store(raw_logs=[raw(1, "disk failure alpha"), raw(1, "fan speed changed"), raw(2, "disk failure alpha"),
                           raw(2, "disk failure alpha"), raw(1, None), raw(3, None)])
    copy = label.labelled_log_copy(spark, path)
    assert copy.count() == 5  # every row but that of id 3, which is in no group
    by_message = {r.message: r.group_labels for r in copy.filter("message is not null").collect()}
    assert by_message["disk failure alpha"] != by_message["fan speed changed"]
    report = label.label_report(spark, path).collect()
    assert sorted(r.n_rows for r in report) == [1, 3]  # rows count by their own message, not by their id
    assert {r.ip for r in report} == {"10.0.0.1"}


def test_train_and_label(spark, store):
    path = store(raw_logs=[raw(1, "disk failure on alpha"), raw(2, "disk failure on beta"), raw(2, "disk failure on beta"), raw(3, "")])
    found = label.train_and_label(spark, path)
    assert rows(found, "log_id", "label", "feature") == sorted(
        [(1, "L_0", ["disk", "failure"]), (2, "L_0", ["disk", "failure"]), (2, "L_0", ["disk", "failure"]), (3, "notag", None)], key=repr)


LIBRARY = [("L_0", "disk failure", "1,2,"), ("L_1", "fan speed changed", "3,"), ("L_2", "never seen", "")]


def test_signature_coverage(spark, store):
    path = store(feature_library=LIBRARY, raw_logs=[
        raw(1, "disk failure"), raw(1, "disk failure"), raw(2, "failure of disk"), raw(3, "fan speed changed"), raw(4, None)])
    # Votes ignore the order of the words; containment does not.
    assert rows(label.signature_coverage(spark, path), "label", "n_contained", "n_voted", "n_both") == [
        ("L_0", 2, 3, 2), ("L_1", 1, 1, 1), ("L_2", 0, 0, 0)]


def test_update_labelled_store(spark, store, tmp_path):
    path = store(feature_library=LIBRARY, labelled_logs=[(1, "Warning", "", "", "disk failure", DAY)],
                 raw_logs=[raw(1, "disk failure"), raw(2, "disk failure"), raw(2, "disk failure"), raw(3, "other words")])
    expected = [(1, "Warning", False), (2, "L_0", True), (3, "", True)]
    assert rows(label.update_labelled_store(spark, path), "log_id", "label", "is_new") == expected
    stored = f"{tmp_path}/stored"
    label.write_labelled_logs(spark.read.parquet(f"{path}/labelled_logs.parquet"), stored, "first")
    spark.createDataFrame([(9, "L_0", "", "", "", DAY)], LABELLED).write.partitionBy("timepartition").parquet(f"{tmp_path}/by_day")
    for _ in range(2):
        label.extend_labelled_store(spark, path, f"{tmp_path}/by_day")
        assert rows(spark.read.parquet(f"{tmp_path}/by_day"), "log_id") == [(1,), (2,), (3,), (9,)]


def test_alarm_lead_up(spark, store):
    at = datetime.datetime(2026, 3, 2, 10, 0)
    path = store(feature_library=LIBRARY, alarm_lines=[("f", 1, f"{DAY} 10:00:00 7 ALM_DISK 10.0.0.1"), ("f", 2, f"{DAY} 10:00:00 7 ALM_FAN 10.0.0.2")],
                 raw_logs=[raw(1, "disk failure", " 10.0.0.1 ", f"{DAY} 09:30:00,125"), raw(2, "disk failure", time=f"{DAY} 09:59:59"),
                           raw(3, "disk failure", time=f"{DAY} 10:00:00"), raw(4, "disk failure", time=f"{DAY} 09:29:59"),
                           raw(5, "fan speed changed", time="02/03/2026 09:59:00"), raw(6, "other words", time=f"{DAY} 09:59:00")])
    assert rows(label.alarm_lead_up(spark, path), "ip", "alarm_time", "alarm", "log_label", "n_rows", "first_time", "last_time") == [
        ("10.0.0.1", at, "ALM_DISK", "L_0", 2, at - datetime.timedelta(minutes=30), at - datetime.timedelta(seconds=1)),
        ("10.0.0.2", at, "ALM_FAN", None, 0, None, None)]


def test_alarm_lead_up_matches_a_search_of_all_pairs(spark, store):
    draw, start = random.Random(3), datetime.datetime(2026, 3, 2, 9)

    def some_time():
        return start + datetime.timedelta(minutes=draw.randrange(0, 240, 5), seconds=draw.choice((-1, 0, 0, 1)))
    alarms = [(f"10.0.0.{draw.randrange(3)}", some_time(), draw.choice(("ALM_DISK", "ALM_FAN"))) for _ in range(40)]
    sent = [raw(i % 50, draw.choice(("disk failure", "fan speed changed", "other words", None)),
                draw.choice(("10.0.0.1", " 10.0.0.1 ", "10.0.0.2", None)), draw.choice((f"{some_time()}", f"{some_time()},125", "", None)))
            for i in range(120)]
    path = store(feature_library=LIBRARY, raw_logs=sent + sent[:30],
                 alarm_lines=[("f", i, f"{t} 7 {alarm} {ip}") for i, (ip, t, alarm) in enumerate(alarms + alarms[:5])])
    labels = {"disk failure": "L_0", "fan speed changed": "L_1"}
    logs_of = [(ip.strip(), datetime.datetime.fromisoformat(time.split(",")[0]), labels[message])
               for _, time, ip, message, _ in set(sent) if ip and time and message in labels]
    expected = []
    for ip, at, alarm in set(alarms):
        near = [(name, t) for host, t, name in logs_of if host == ip and at - datetime.timedelta(minutes=30) <= t < at]
        expected += [(ip, at, alarm, name, len(times), min(times), max(times)) for name in labels.values()
                     if (times := [t for other, t in near if other == name])]
        expected += [] if near else [(ip, at, alarm, None, 0, None, None)]
    found = label.alarm_lead_up(spark, path)
    assert rows(found, "ip", "alarm_time", "alarm", "log_label", "n_rows", "first_time", "last_time") == sorted(expected, key=repr)


def test_alarm_lead_up_joins_once(spark, store):
    path = store(feature_library=LIBRARY, alarm_lines=[("f", 1, f"{DAY} 10:00:00 7 ALM_DISK 10.0.0.1")], raw_logs=[raw(1, "disk failure")])
    plan = label.alarm_lead_up(spark, path)._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"Join .*\balarm_time#", plan)) == 1  # no second join to find the alarms without logs


def test_message_queries(spark, store):
    path = store(feature_library=LIBRARY, raw_logs=[
        raw(1, "disk failure disk"), raw(1, "disk failure disk"), raw(2, "Disk  failure disk", "10.0.0.2"), raw(3, "fan speed"), raw(4, " ")])
    assert rows(logs.build_token_dictionary(spark, path), "term_id", "term_count", "term") == [
        (1, 6, "disk"), (2, 3, "failure"), (3, 1, "fan"), (4, 1, "speed")]
    assert rows(logs.vectorize_messages(spark, path), "log_id", "vector") == [(1, [1, 2, 1]), (2, [1, 2, 1]), (3, [3, 4])]
    assert rows(logs.devectorize_vectors(spark, path), "log_id", "tokens")[2] == (3, ["fan", "speed"])
    assert rows(logs.tag_vectors(spark, path), "label", "vector_text", "log_ids") == [("L0", "1,2,1", [1, 2]), ("L1", "3,4", [3])]
    assert rows(logs.group_messages(spark, path), "tokens", "log_ids", "n_rows") == [
        (["disk", "failure", "disk"], [1, 2], 3), (["fan", "speed"], [3], 1)]
    assert rows(logs.clean_source_logs(spark, path), "message", "n_rows") == [("disk failure disk", 3), ("fan speed", 1)]
    assert rows(logs.distinct_messages(spark, path), "tokens", "n_tokens") == [(["disk", "failure", "disk"], 3), (["fan", "speed"], 2)]
    best = logs.search_top_k(spark, path, ["fan"]).collect()
    assert [(r["rank"], r.log_id, r.total_hits) for r in best if r.score > 0] == [(1, 3, 1)]
    assert rows(label.unmatched_message_groups(spark, path), "message", "n_rows", "n_hosts") == [("fan speed", 1, 1)]
    assert rows(label.daily_label_counts(spark, path), "ip", "label", "n_rows", "n_distinct_ids") == [
        ("10.0.0.1", "", 1, 1), ("10.0.0.1", "L_0", 2, 1), ("10.0.0.1", "notag", 1, 1), ("10.0.0.2", "L_0", 1, 1)]


def test_cleaned_messages_are_stored_once(spark, store, tmp_path):
    path = store(raw_logs=[raw(1, "disk failure"), raw(2, "Disk  failure"), raw(3, "fan speed"), raw(4, None)])
    table = f"parquet_{tmp_path.name}".replace("-", "_")
    spark.sql(f"CREATE TABLE {table} (message string) USING parquet LOCATION '{tmp_path}/cleaned'")
    for days in ((DAY, DAY), (None, None), ("2026-03-03", None)):
        logs.write_cleaned_messages(spark, path, table, *days)
        assert rows(spark.table(table), "message") == [("disk failure",), ("fan speed",)]
    spark.sql(f"DROP TABLE {table}")


def test_parsed_files(spark, store, tmp_path):
    center = "alarm;core;10.0.0.1;2026-3-2 10:00:00 KQNMRT-418-OPS-CL-SEV2:disk: failure".encode("gbk")
    good = "alarm;core;10.0.0.1;2026-3-2 10:00:00 KQNMRT-418-OPS-CL-SEV2 disk:failure".encode("gbk")
    path = store(center_log_lines=[("f", 1, good), ("f", 2, "cut;off".encode("gbk")), ("f", 3, center)],
                 program_log_lines=[("g", 1, f"{DAY} 10:00:00,123 77 WARN disk: slow answer"), ("g", 2, "\tat somewhere")],
                 transaction_lines=[(1, "a,b"), (2, "a , b"), (3, "b"), (4, "")])
    parse.write_center_logs(spark, path, f"{tmp_path}/center")
    kept = spark.read.parquet(f"{tmp_path}/center/records").collect()
    assert [(r.line_no, r.source, r.message) for r in kept] == [(1, "disk", "failure")]
    assert rows(spark.read.parquet(f"{tmp_path}/center/rejects"), "line_no", "text")[0] == (2, "cut;off")
    parse.write_program_logs(spark, path, f"{tmp_path}/program")
    assert spark.read.parquet(f"{tmp_path}/program").count() == 1
    assert rows(mine.first_itemset(spark, path), "items", "freq") == [(["b"], 3)]
