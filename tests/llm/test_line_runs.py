"""Repeated lines on small made-up documents, against a plain version."""

import random
from collections import defaultdict

from logspark.llm import line_runs

SPACE = " \t\n\x0b\x0c\r"
LOWER = {c: c + 32 for c in range(65, 91)}


def slow_drop(rows, least_chars, least_docs):
    def key(line):
        return line.strip(SPACE).translate(LOWER)
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(-1 if i is None else i)
    found = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < least_chars or len(holders[key(x)]) < least_docs
                or max(holders[key(x)]) == (-1 if i is None else i)]
        found.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return found


def ordered(rows):
    return sorted((tuple(r) for r in rows), key=repr)


def test_lines_match_a_plain_version(spark):
    rng = random.Random(3)
    pool = ["short", "", "  ", "a line of some length", "A Line Of Some Length\t", "une ligne assez Élevée", "une ligne assez élevée",
            *[f"shared line number {n}" for n in range(12)]]
    rows = [(i, "\n".join(rng.choice(pool) for _ in range(rng.randint(0, 9)))) for i in range(120)]
    rows += [(None, "shared line number 1\nx"), (None, None), (200, None), (201, ""), (202, "\n"), (203, "\n\n" + "long " * 20000),
             (204, "a line of some length"), (204, "a line of some length"), (204, "another text\na line of some length")]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, a int, places string")
    assert ordered(line_runs.drop_repeated_lines(docs, least_chars=12, batches=5).collect()) == ordered(slow_drop(rows, 12, 3))


def test_runs_are_merged_and_found_again(spark):
    docs = spark.createDataFrame([(i, f"first line {i % 7}\nsecond line {i % 3}") for i in range(60)], "id long, text string")
    lines = line_runs.hashed_lines(docs, 5)
    runs = line_runs.LineRuns(spark, fanout=2)
    for n in range(6):
        runs.add(lines.filter(f"id % 6 = {n}"))
    version, now = runs._runs()
    assert [r.level for r in now] == [1, 2]
    spark.sql(f"DROP TABLE {now[0].run}")  # a later session starts without the table
    again = line_runs.LineRuns(spark, runs.path, fanout=2)
    assert sorted(r["last"] for r in again.repeated().collect()) == [53, 54, 55, 56, 57, 57, 58, 58, 59, 59]


def test_a_batch_joins_the_runs_without_moving_them(spark):
    lines = line_runs.hashed_lines(spark.createDataFrame([(1, "some line here")], "id long, text string"), 5)
    runs = line_runs.LineRuns(spark)
    runs.add(lines)
    table = runs._table(runs._runs()[1][0])
    fresh = lines.select("id", "a", "b").groupBy("a", "b").count()
    plan = fresh.hint("merge").join(table, ["a", "b"], "left_anti")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_no_documents(spark):
    assert line_runs.drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
