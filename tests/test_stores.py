"""Stored tables: days and whole tables replaced at once, and stored labels brought up to date."""

import pytest
from pyspark.sql import functions as F

from logspark.functions import tokens as T
from logspark.operators.labeling import label_by_containment
from logspark.plans import label
from logspark.sinks.files import replace_table

COLUMNS = "id long, timepartition string"


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_a_table_is_replaced_only_when_written(spark, tmp_path):
    one, two = spark.createDataFrame([(1, "d ")], COLUMNS), spark.createDataFrame([("x",)], "other string")
    assert replace_table(one, "replaced_rows", str(tmp_path)) is None
    failing = two.select(F.raise_error(F.lit("made to fail")).alias("other"))
    with pytest.raises(Exception, match="made to fail"):
        replace_table(failing, "replaced_rows", str(tmp_path))
    assert rows_of(spark.table("replaced_rows")) == [(1, "d ")]
    old = replace_table(two, "replaced_rows", str(tmp_path))
    assert rows_of(spark.table("replaced_rows")) == [("x",)] and rows_of(spark.table(old)) == [(1, "d ")]


def test_copies_replace_earlier_copies(spark, small_dir):
    for _ in range(2):
        upper = label.upper_column(spark, small_dir)
    source = spark.read.parquet(f"{small_dir}/labelled_logs.parquet")
    assert rows_of(upper.select("log_id", "message")) == sorted(((r.log_id, r.message.upper()) for r in source.collect()), key=repr)
    assert rows_of(label.copy_table(spark, small_dir)) == rows_of(spark.read.parquet(f"{small_dir}/feature_library.parquet"))


def test_relabelled_store_keeps_every_row(spark, small_dir):
    source = spark.read.parquet(f"{small_dir}/labelled_logs.parquet")
    expected = label_by_containment(source.withColumnRenamed("label", "old_label").withColumn("tokens", T.clean_tokens("message")),
                                    label.features(spark, small_dir))
    columns = ["log_id", "old_label", "label", "event_time", "ip", "message", "timepartition"]
    got = label.relabel_store(spark, small_dir)
    assert rows_of(got.select(*columns)) == rows_of(expected.select(*columns))
    assert got.filter("changed != (old_label is distinct from label)").count() == 0
