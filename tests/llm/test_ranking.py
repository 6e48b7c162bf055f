"""Ranked search against plain scores of every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from candela.llm import ranking as R

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), w) for w in TERM.findall(text or "")]


def plain_ranking(docs, items, top=R.TOP):
    counted = [(i, Counter(terms(t))) for i, t in docs]
    counted = [(i, c, sum(c.values())) for i, c in counted if c]
    n, total = len(counted), sum(length for *_, length in counted)
    df = Counter(w for _, c, _ in counted for w in c)
    rows = []
    for item, text in items:
        scores = []
        for doc, c, length in counted:
            m = 100 - 90 + (90 * length * n) // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * ((10**9 * c[w]) // (1000 * c[w] + 8 * m))
                        for w in set(terms(text)) if w in c)
            if score > 0:
                scores.append((-score, doc is None, doc or 0, doc))
        rows += [(item, rank, doc, -score) for rank, (score, *_, doc) in enumerate(sorted(scores)[:top], 1)]
    return sorted(rows, key=str)


def invented(seed: int, docs: int, items: int):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" if i % 7 else f"É{i}" for i in range(300)]
    odds = [1 / (i + 1) for i in range(300)]
    texts = [rng.choice([" ", ", ", "\n"]).join(rng.choices(vocabulary, odds, k=rng.choice([1, 5, 40, 400, 3000]))) for _ in range(docs)]
    asked = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([1, 8, 30])))) for i in range(items)]
    return [*enumerate(texts), (docs, None), (docs + 1, " ?! "), (docs + 2, "W1 w1 " * 50_000), (None, texts[0]), (5, texts[5]),
            *((1000 + i, texts[1]) for i in range(60))], [*asked, (0, asked[0][1]), (77, None), (78, "unheard of"), (None, "w1 W2"), (79, texts[1])]


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_scores_of_all_documents(spark, seed, monkeypatch):
    docs, items = invented(seed, 150, 25)
    monkeypatch.setattr(R, "QUERY_WORDS", 100 if seed == 1 else 10_000)  # several runs of queries, or one
    table = spark.createDataFrame([(i, t, 1, 2) for i, t in docs], "doc_id long, text string, score int, rank int").repartition(4)
    asked = spark.createDataFrame(items, "item_id long, text string")
    assert sorted(map(tuple, R.rank_documents(spark, table, asked).collect()), key=str) == plain_ranking(docs, items)


def test_bounds_are_never_below_scores():
    docs, items = invented(3, 300, 40)
    texts = pa.array([(t or "").encode() for _, t in docs], pa.binary())
    found = R.count_words(texts)
    keys = np.arange(len(docs))
    words = sorted({w for _, t in items for w in terms(t)})
    pairs = np.array([(q, words.index(w)) for q, (_, t) in enumerate(items) for w in set(terms(t))]).T
    weights = np.random.default_rng(1).integers(0, 9000, len(words))
    asked = pa.array(words, pa.large_string())
    queries = R.Queries([i for i, _ in items], asked, R._hashes(asked), weights, *pairs, int((found.lengths > 0).sum()), int(found.lengths.sum()))
    scores, seen, ratios = queries.scores(texts), 0, []
    for block in R._signed(keys, found):
        row = block.to_pylist()[0]
        own, lengths = (np.frombuffer(row[c], "<i8") for c in ("keys", "lengths"))
        bounds = queries.bounds(lengths, row["width"], row["slices"])
        assert (bounds >= scores[:, own]).all()
        ratios.append((bounds.max(axis=1) + 1) / (scores[:, own].max(axis=1) + 1))
        seen += len(own)
    assert seen == (found.lengths > 0).sum()
    assert np.median(np.concatenate(ratios)) < 1.2


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert R.rank_documents(spark, docs, items).count() == 0
    assert R.rank_documents(spark, docs.union(docs), items.limit(0)).count() == 0
