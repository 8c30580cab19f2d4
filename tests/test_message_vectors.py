"""Token-id vectors of long messages, on tables made up for the tests."""

import re

import pytest

from logspark.plans import logs

RAW = "log_id long, event_time string, ip string, message string, timepartition string"
LONG = " ".join(f"step{i}x worker" for i in range(300))  # made up


@pytest.fixture
def logs_dir(spark, tmp_path):
    rows = [(i, "2026-03-02 10:00:00", "10.0.0.1", m, "2026-03-02") for i, m in enumerate([LONG, "fan speed", LONG, None, " ", "fan speed"])]
    spark.createDataFrame(rows + rows[:1], RAW).write.parquet(f"{tmp_path}/raw_logs.parquet")
    return str(tmp_path)


def columns_copied_per_token(df):
    """The columns that go into each step that makes a row of every token."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    inputs = re.findall(r"Generate posexplode.*\n.*?(?:Project|Filter|Relation|LogicalRDD|Aggregate)(.*)", plan)
    assert inputs
    return set(re.findall(r"([a-z_]+)#", " ".join(inputs)))


def test_message_text_is_not_copied_to_its_tokens(spark, logs_dir):
    vectors = logs.vectorize_messages(spark, logs_dir)
    assert "message" not in columns_copied_per_token(vectors)
    assert sorted((r.log_id, r.n_terms) for r in vectors.collect()) == [(0, 600), (1, 2), (2, 600), (5, 2)]


def test_vectors_are_mapped_back_by_number(spark, logs_dir):
    found = logs.devectorize_vectors(spark, logs_dir)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert not re.search(r"Aggregate \[vector#", plan)  # a vector as key would be copied to each of its terms
    assert {r.log_id: " ".join(r.tokens) for r in found.collect()} == {0: LONG, 1: "fan speed", 2: LONG, 5: "fan speed"}


def test_equal_vectors_are_tagged_without_copied_texts(spark, logs_dir):
    vectors = logs.message_vectors(spark, logs_dir)
    assert "message" not in columns_copied_per_token(vectors)
    assert sorted(r.log_ids for r in logs.tag_vectors(spark, logs_dir).collect()) == [[0, 2], [1, 5]]


def test_rows_are_dealt_out_once_by_message(spark, logs_dir):
    plan = logs.devectorize_vectors(spark, logs_dir)._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(log_id#\d+L?, event_time", plan)


def test_vectors_are_tagged_once_per_message(spark, logs_dir, monkeypatch):
    tagged, tag = [], logs.D.tag_vectors
    monkeypatch.setattr(logs.D, "tag_vectors", lambda vectors, *rest: tagged.append(vectors.count()) or tag(vectors, *rest))
    assert sorted(r.log_ids for r in logs.tag_vectors(spark, logs_dir).collect()) == [[0, 2], [1, 5]]
    assert tagged == [2]


def test_vectors_are_read_once_to_map_them_back(spark, logs_dir):
    plan = logs.devectorize_vectors(spark, logs_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall("Generate posexplode", plan)) == 2  # tokens to ids, and ids to terms


def test_terms_are_collected_only_where_whole_vectors_are(spark):
    vectors = spark.createDataFrame([(1, [2, 1])], "id long, vector array<long>")
    dictionary = spark.createDataFrame([(1, "disk"), (2, "fan")], "term_id long, term string")
    plan = logs.D.devectorize(vectors, dictionary)._jdf.queryExecution().executedPlan().toString()
    assert "partial_collect_list" in plan
    assert not re.search(r"Exchange hashpartitioning.*\n.*partial_collect_list", plan)


def test_unknown_ids_and_empty_vectors(spark):
    vectors = spark.createDataFrame([(1, [2, 9, 1, 2]), (2, [9]), (3, []), (4, None), (5, [None, 1])], "id long, vector array<long>")
    dictionary = spark.createDataFrame([(1, 5, "disk"), (2, 3, "fan")], "term_id long, term_count long, term string")
    found = logs.D.devectorize(vectors, dictionary)
    assert {r.id: r.tokens for r in found.collect()} == {1: ["fan", "disk", "fan"], 2: [], 3: [], 4: [], 5: ["disk"]}
