"""The labelled event table, payload decoding and alarm warnings on rows made up for the tests."""

import datetime

import pytest
from pyspark.sql import functions as F

from logspark.functions.times import parse_any_time
from logspark.plans import events
from logspark.streaming import payloads

AT = datetime.datetime(2026, 3, 2, 1, 5, 9)


@pytest.mark.parametrize("text, expected", [
    ("2026-03-02 01:05:09", AT), ("2026-3-2 1:5:9", AT), ("2026/3/2 01:05:09", AT), ("02/03/2026 01:05:09", AT),
    ("2026年3月2日 01时05分09秒", AT), ("2026-03-02 01时05分09秒", AT), ("2026-02-30 01:05:09", None), ("2026-03-02 24:05:09", None),
    ("2026-03-02 01:05:60", None), ("2026-03-02  01:05:09", None), ("2026-03-02 01:05:09 ", None), ("2026-03-02 01:05:09\n", None),
    ("2026-03/02 01:05:09", None), ("26-03-02 01:05:09", None), ("2026-03-02", None), ("", None), (None, None)])
def test_times_in_all_forms(spark, text, expected):
    assert spark.createDataFrame([(text,)], "t string").select(parse_any_time("t")).first()[0] == expected


def test_label_all_sources(spark, tmp_path):
    def table(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    raw = (1, "2026-03-02 01:05:09,125", " 10.0.0.1 ", "disk failure now", "2026-03-02")
    table("raw_logs", [raw, raw, (2, "", None, None, "2026-03-02")],
          "log_id long, event_time string, ip string, message string, timepartition string")
    table("feature_library", [("L_0", "disk failure", "")], "label string, feature string, doc_ids string")
    table("program_log_lines", [("p", 1, "banner"), ("p", 2, "2026/03/02 01:05:09,001 7 WARN main: disk failure"), ("p", 3, "\tat x")],
          "file_name string, line_no long, line string")
    line = "svc;net;10.0.0.2;2026-3-2 01:05:09 KQNMRT-418-OPS-CL-SEV2 fan:speed changed"
    table("center_log_lines", [("c", 1, line.encode("gbk")), ("c", 2, b"cut;off")], "file_name string, line_no long, raw_line binary")
    found = events.label_all_sources(spark, str(tmp_path))
    events.write_labelled_events(found, f"{tmp_path}/events")
    stored = spark.read.parquet(f"{tmp_path}/events").select(*found.columns)
    assert {r.record_id: (r.source, r.event_time, r.ip, r.label) for r in stored.collect()} == {
        "1": ("raw", AT, "10.0.0.1", "L_0"), "2": ("raw", None, None, "notag"),
        "p:2": ("program", AT, None, "L_0"), "c:1": ("center", AT, "10.0.0.2", "")}
    assert found.count() == 4


def test_damaged_payloads_are_set_aside(spark, tmp_path):
    # Five fields: a type (0 null, 2 text), and for texts twice the number of bytes and the bytes.
    whole = b"\x02\x02" + b"7" + b"\x00" + b"\x02\x00" + b"\x02\x06" + "盘".encode() + b"\x02\x82\x02" + b"x" * 129
    sent = [whole, whole[:-1], whole + b"\x00", None, b"", b"\x04" + whole[1:], b"\x02\x02\xff" + whole[3:]]
    rows = [("t", 0, i, data) for i, data in enumerate(sent)]
    schema = f"{payloads.POSITION}, payload binary"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/in")
    for _ in range(2):  # a restart adds nothing
        stream = spark.readStream.schema(schema).parquet(f"{tmp_path}/in")
        payloads.start_decoding(stream, f"{tmp_path}/out", f"{tmp_path}/state", available_now=True).awaitTermination()
    found = {r.kafka_offset: tuple(r)[3:] for r in payloads.read_decoded(spark, f"{tmp_path}/out").collect()}
    assert found == {0: ("ok", "7", None, "", "盘", "x" * 129), **{i: ("rejected", *[None] * 5) for i in range(1, 7)}}
    kept = spark.read.parquet(f"{tmp_path}/out/rejects").filter("kafka_offset = 1").first()
    assert bytes(kept.payload) == whole[:-1]
