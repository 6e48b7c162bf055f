"""The corpus pipeline on small rows, odd ones included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, n_chars int, lang_pred string, component_id int, secrets string"
PASSAGE = " ".join(f"shared{i}" for i in range(25))
# Invented texts and credentials.
TEXTS = {
    1: "the dog and the cat sleep", 2: "der Hund und die Katze schlafen", 3: "der Hund und die Katze schlafen",
    4: None, 5: "", 6: "12 + 3", 7: f"first {PASSAGE} end", 8: f"second text with other words, then {PASSAGE}",
    9: "my password = abcdefghijklmnop is a secret", 10: "long " * 3000,
}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 2 else "de", None, "a", 1, "b") for i, t in TEXTS.items()]
    nameless = [(None, "a text without any number", None, 5, None, None, None)] * 2
    return spark.createDataFrame(rows + nameless, SCHEMA).repartition(3)


def texts(df):
    return {r["doc_id"]: r["text"] for r in df.collect() if r["doc_id"] is not None}


def test_each_stage_on_odd_documents(spark, docs):
    language, near, repeated, secret, packed = (f for _, f in pipeline.STAGES)
    assert texts(language(spark, docs, "")) == {i: t for i, t in TEXTS.items() if i not in (4, 5, 6)}
    kept = near(spark, docs, "")
    # Of equal texts, and of those without words, the first stays, also among rows without a number.
    assert texts(kept) == {i: t for i, t in TEXTS.items() if i not in (3, 5)}
    assert kept.where("doc_id is null").count() == 1
    cut = texts(repeated(spark, docs, ""))
    assert cut[7] == TEXTS[7] and cut[8] == "second text with other words, then"
    assert len(cut) == len(TEXTS)
    assert texts(secret(spark, docs, "")) == TEXTS | {9: "my [secret] is a secret"}
    for stage in (language, near, repeated, secret):
        assert stage(spark, docs, "").columns == docs.columns
    assert {r["doc_id"] for r in packed(spark, docs, "").collect()} == {None, *TEXTS}


def test_copies_go_whatever_their_number(spark):
    rows = [(None, "one text of a few words"), (7, "one text of a few words"), (7, "one text of a few words"),
            (3, "something else altogether"), (3, "and a third one, not like the others"), (9, "something else altogether")]
    kept = pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, kept.collect())) == sorted([rows[1], rows[3], rows[4]])


def test_documents_without_labels_stay(spark, docs):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = pipeline.keep_known_languages(spark, unlabelled, "")
    assert texts(kept) == {i: t for i, t in TEXTS.items() if i not in (4, 5, 6)}
    assert kept.where("doc_id is null").count() == 2


def test_empty_table_passes_all_stages(spark, docs):
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs.limit(0), "").count() == 0


def test_columns_named_like_results_keep_their_values(spark, docs):
    own = ["lang_pred", "score", "n_words", "n_removed", "secrets", "component_id", "fingerprint", "a.b"]
    more = docs.select("doc_id", "text", "lang", *[F.concat(F.lit(c), F.col("doc_id")).alias(c) for c in own])
    for _, stage in pipeline.STAGES[:-1]:
        found = stage(spark, more, "")
        assert found.schema.simpleString() == more.schema.simpleString()
        rows = [r for r in found.collect() if r["doc_id"] is not None]
        assert rows and all(r[c] == f"{c}{r['doc_id']}" for r in rows for c in own)
