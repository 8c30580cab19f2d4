"""The corpus pipeline on small made-up documents."""

import random

import corpus_pipeline


def test_every_stage_takes_effect(spark):
    rng = random.Random(10)
    rows = []
    for i in range(120):
        rows.append((i, " ".join(f"w{rng.randrange(10**6)}" for _ in range(60)), "en", f"s{i % 3}", 0))
    rows += [(500, rows[0][1], "en", "s0", 0), (501, "too short", "en", "s0", 0), (502, None, None, "s1", 0), (1, rows[1][1], "en", "s1", 0),
             (503, rows[5][1].replace("w", "v") + ' token="abcdefghijklmnop1"', "en", None, 0)]  # an invented secret
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, "")
        docs = spark.createDataFrame(docs.collect(), docs.schema)
        seen[name] = docs
        assert name == "token ids" or docs.columns == before.columns
    ids = {name: sorted(r.doc_id for r in df.collect()) for name, df in seen.items()}
    assert ids["quality rules"] == sorted([*range(120), 500, 1, 503])
    assert ids["near-duplicates"] == ids["secrets"] == [*range(120), 503]
    assert [r.text for r in seen["secrets"].filter("doc_id = 503").collect()][0].endswith(' [assign]"')
    assert set(ids["source mix"]) <= set(ids["secrets"]) and ids["token ids"] == ids["source mix"]
    assert seen["token ids"].filter("not round_trip or n_tokens < 60").count() == 0


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
        assert docs.count() == 0


def test_columns_of_any_name_pass_through(spark):
    names = ["n_words", "failed", "row", "doc", "fingerprint", "spans", "blob", "masked", "id", "copies", "col", "_row", "_spans", "_id", "a b"]
    text = "w1 w2 w3 w4 w5 w6 w7 w8 w9 w10 w11 w12 w13 w14 w15 w16 w17 w18 w19 w20 w21 password=abcdefghijklmnop"  # an invented secret
    docs = spark.createDataFrame([(1, text, "s", 0, *names), (2, text.replace("w1", "v"), "s", 0, *names)],
                                 f"doc_id long, text string, source string, n_chars long, {', '.join(f'`{n}` string' for n in names)}")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == ["doc_id", "text", "source", "n_chars", *names] and {tuple(r)[4:] for r in docs.collect()} == {tuple(names)}
