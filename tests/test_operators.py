"""Golden cases and brute-force checks of the custom operators."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from logspark.functions import tokens as T
from logspark.operators import labeling as LB
from logspark.operators.graph import connected_components
from logspark.operators.signatures import cluster_signatures, dfs_order
from logspark.operators.timeline import transactions
from logspark.sources.text import read_multiline_logs, read_transactions


def lcs_dp(a, b):
    c = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            c[i][j] = c[i - 1][j - 1] + 1 if a[i - 1] == b[j - 1] else max(c[i - 1][j], c[i][j - 1])
    return c[-1][-1]


def is_subseq(x, y):
    it = iter(y)
    return all(t in it for t in x)


def test_noise_and_trim_golden(spark):
    rows = [("3.5",), ("1,024",), ("add",), ("dead",), ("0x41c7be9930d25af8",), ("10mb",), ("mb",),
            ("gb",), ("192.168.8.1",), ("a_b",), ("disk",)]
    df = spark.createDataFrame(rows, "t string")
    got = {r.t: (r.n, r.u) for r in df.select("t", T.is_noise("t", False).alias("n"),
                                                 T.is_noise("t", True).alias("u")).collect()}
    assert got["mb"] == (False, False) and got["gb"] == (False, False)
    assert got["10mb"][0] and got["add"][0] and got["dead"][0] and got["192.168.8.1"][0]
    assert got["a_b"] == (False, True) and got["disk"] == (False, False)
    trims = spark.createDataFrame([(x,) for x in ["sda1", "v6", "v66", "a.b2.3", "x1y22", "disk"]], "t string")
    out = {r.t: r.x for r in trims.select("t", T.trim_numeric_tail("t").alias("x")).collect()}
    assert out == {"sda1": "sda", "v6": "v6", "v66": "v6", "a.b2.3": "a.b", "x1y22": "x1y", "disk": "disk"}


def test_tokenize_examples(spark):
    # Short log lines; the one with a segment code is made up for the test.
    rows = [("smartd[7284]: Device: /dev/sda",), ("KQNMRT-418-OPS-CL-SEV3;Disk  ERROR at device SDA1",),
            ("磁盘 a.b's x:y 1,024 3.5",), (None,), ("   ",)]
    df = spark.createDataFrame(rows, "m string")
    out = [r.t for r in df.select(T.tokenize("m").alias("t")).collect()]
    assert out[0] == ["smartd", "7284", "device", "dev", "sda"]
    assert out[2] == ["磁", "盘", "a.b's", "x:y", "1,024", "3.5"]
    assert out[3] is None and out[4] == []
    clean = [r.t for r in df.select(T.clean_tokens("m").alias("t")).collect()]
    assert clean[1] == ["disk", "error", "device", "sda"]


def union_find(n, edges):
    parent = list(range(n))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {i: min(j for j in range(n) if find(j) == find(i)) for i in range(n)}


def test_connected_components_equal_union_find(spark):
    rng = random.Random(3)
    n = 80
    edges = [(rng.randrange(n), rng.randrange(n)) for _ in range(60)] + [(i, i + 1) for i in range(40, 60)]
    vertices = spark.createDataFrame([(i,) for i in range(n)], "id long")
    e = spark.createDataFrame(edges, "src long, dst long")
    got = {r.id: r.component for r in connected_components(vertices, e).collect()}
    assert got == union_find(n, edges)


def test_dfs_order_and_signature_golden(spark):
    assert dfs_order([0, 1, 2, 3], [(0, 2), (2, 1), (0, 3)]) == [0, 2, 1, 3]
    msgs = ["disk error on device sda", "disk error at device sdb", "disk error on device sdc"]
    members = spark.createDataFrame([(0, i, m.split()) for i, m in enumerate(msgs)],
                                    "component long, id long, tokens array<string>")
    edges = spark.createDataFrame([(0, 1), (0, 2), (1, 2)], "src long, dst long")
    row = cluster_signatures(members, edges).collect()[0]
    assert row.feature == ["disk", "error", "device"] and row.n_members == 3


VOTE_FEATURES = [("A", "disk error"), ("B", "disk full warning"), ("C", "link down"), ("D", "link up")]


@pytest.mark.parametrize("text,label", [("disk error", "A"), ("disk", "A"), ("link", "Warning"),
                                        ("full", "NoTag"), ("reboot", "NoTag"), ("error error error", "A"),
                                        ("", "NoTag")])
def test_vote_golden(spark, text, label):
    feats = spark.createDataFrame(VOTE_FEATURES, "label string, feature string")
    rows = spark.createDataFrame([(text.split(),)], "tokens array<string>")
    assert LB.label_by_votes(rows, feats).collect()[0].label == label


def test_containment_equals_brute_force(spark):
    rng = random.Random(5)
    words = ["a", "b", "c", "d", "e"]
    feats = [(f"L_{i}", " ".join(rng.choice(words) for _ in range(rng.randint(1, 3))) + (" " if i % 4 == 0 else ""))
             for i in range(25)]
    rows = [([rng.choice(words) for _ in range(rng.randint(0, 6))],) for _ in range(200)] + [(None,)]
    fdf = spark.createDataFrame(feats, "label string, feature string")
    rdf = spark.createDataFrame(rows, "tokens array<string>")
    got = [(tuple(r.tokens) if r.tokens is not None else None, r.label)
           for r in LB.label_by_containment(rdf, fdf).collect()]
    parsed = [(lab, [t for t in f.split(" ") if t]) for lab, f in feats]
    for tokens, label in got:
        if not tokens:
            assert label == "notag"
            continue
        matches = [(-len(f), lab) for lab, f in parsed if f and is_subseq(f, tokens)]
        assert label == (min(matches)[1] if matches else "")
    assert len(got) == len(rows)


def test_labelling_computes_the_tokens_of_each_row_once(spark):
    calls = spark.sparkContext.accumulator(0)

    @F.udf("array<string>")
    def words(text):
        calls.add(1)
        return text.split()

    rows = spark.createDataFrame([(i, f"disk error {i % 3}") for i in range(40)], "id long, message string")
    feats = spark.createDataFrame([("A", "disk 1"), ("B", "disk")], "label string, feature string")
    labelled = LB.label_by_containment(rows.withColumn("tokens", words("message")), feats)
    assert {(r.id, r.label) for r in labelled.collect()} == {(i, "A" if i % 3 == 1 else "B") for i in range(40)}
    assert calls.value == 40


def test_sliding_transactions_golden(spark):
    import datetime as dt
    t0 = dt.datetime(2026, 3, 2, 0, 0, 0)
    events = [(0, "L_0", "log"), (5, "A", "alarm"), (10, "L_1", "log"), (12, "L_2", "log"), (25, "A", "alarm"),
              (31, "L_3", "log"), (40, "L_0", "log")]
    df = spark.createDataFrame([("h", t0 + dt.timedelta(minutes=m), lab, src) for m, lab, src in events],
                               "ip string, time timestamp_ntz, label string, source string")
    got = {(r.window_start - t0).seconds // 60: r.items for r in transactions(df, 30, 10).collect()}
    assert got == {0: ["A", "L_0", "L_1", "L_2"], 10: ["A", "L_1", "L_2", "L_3"], 20: ["A", "L_0", "L_3"]}


BASKETS = [(1, "a,b"), (2, "a , b,c"), (3, "a,c,"), (4, "b"), (5, "")]


def test_multiline_records_golden(spark):
    lines = [("f", 1, "boot"), ("f", 2, "2014-07-31 15:14:39 1 INFO x"), ("f", 3, "  at y"),
             ("f", 4, "2014-07-31 15:14:40 2 WARN z"), ("g", 1, "2014年7月31日 15时14分39秒 x"), ("g", 2, "tail")]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    got = {(r.file_name, r.first_line_no): (r.n_lines, r.text, r.has_header)
           for r in read_multiline_logs(df, block_lines=2).collect()}
    assert got == {("f", 1): (1, "boot", False), ("f", 2): (2, "2014-07-31 15:14:39 1 INFO x  at y", True),
                   ("f", 4): (1, "2014-07-31 15:14:40 2 WARN z", True),
                   ("g", 1): (2, "2014年7月31日 15时14分39秒 xtail", True)}


def test_dense_index_is_gap_free_and_stable(spark):
    from pyspark.sql import functions as F

    from logspark.functions.ids import dense_index

    rng = random.Random(3)
    keys = [f"k{rng.randint(0, 10**6):07d}" for _ in range(3000)] + ["dup"] * 5 + [""]
    # Shuffled input spread over many partitions, so range bounds come from a sample.
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "key string, i long").repartition(7)
    first = dense_index(df, [F.col("key"), F.col("i")], "id", start=1, num_partitions=5)
    rows = sorted((r.id, r.key, r.i) for r in first.collect())
    assert [r[0] for r in rows] == list(range(1, len(keys) + 1))
    assert [(r[1], r[2]) for r in rows] == sorted((k, i) for i, k in enumerate(keys))
    again = {(r.key, r.i): r.id for r in first.collect()}
    assert again == {(r[1], r[2]): r[0] for r in rows}


def test_maybe_broadcast_checks_rows_and_bytes(spark, capsys):
    df = spark.createDataFrame([(i, ["tok"] * 50) for i in range(100)], "k long, toks array<string>")

    def hinted(d):
        capsys.readouterr()
        d.explain(extended=True)
        return "strategy=broadcast" in capsys.readouterr().out

    assert hinted(LB.maybe_broadcast(df))
    assert not hinted(LB.maybe_broadcast(df, max_rows=10))
    assert not hinted(LB.maybe_broadcast(df, max_bytes=1000))


def test_labelled_rows_are_appended_and_retries_replace_their_own(spark, tmp_path):
    from logspark.plans.label import write_labelled_logs
    columns = "log_id long, label string, event_time string, ip string, message string, timepartition string"
    first = spark.createDataFrame([(1, "L_1", "", "", "", "2026-03-02"), (2, "L_1", "", "", "", "2026-03-03")], columns)
    second = spark.createDataFrame([(3, "L_2", "", "", "", "2026-03-02")], columns)
    for rows, run in ((first, "a"), (second, "b"), (second, "b")):
        write_labelled_logs(rows, f"{tmp_path}/labelled", run)
    assert sorted(r.log_id for r in spark.read.parquet(f"{tmp_path}/labelled").collect()) == [1, 2, 3]
