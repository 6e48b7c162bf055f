"""Collocations against plain counts of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest

from candela.llm import phrases as P


def plain_phrases(docs, min_count, top):
    counts, totals = {}, Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            found = counts.setdefault(lang, Counter())
            for n in range(1, 5):
                found.update(zip(*(words[i:] for i in range(n))))
    rows = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= min_count}
        inside = Counter()
        for p, a in frequent.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    inside[p[i:i + n]] = max(inside[p[i:i + n]], a)
        kept = []
        for p, a in frequent.items():
            score, _, l, r = min((2_000_000 * a // (found[p[:k]] + found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p)))
            if 100 * inside[p] < 80 * a:
                kept.append((-score, -a, " ".join(p).encode(), l, r))
        rows += [(lang, rank, p.decode(), -a, l, r, totals[lang], -score) for rank, (score, a, p, l, r) in enumerate(sorted(kept)[:top], 1)]
    return sorted(rows)


@pytest.mark.parametrize("seed,trie,top", [(1, 500_000, 2000), (2, 40, 25)])
def test_equals_plain_counts(spark, seed, trie, top, monkeypatch):
    monkeypatch.setattr(P, "TRIE_PHRASES", trie)
    monkeypatch.setattr(P, "SHARD_BYTES", 3000)
    rng = random.Random(seed)
    words = ["New", "york", "times", "the", "of", "é", "\x1cx", "-", "a\x00", "naïve", "THE", "ﬁ", *(f"w{i}" for i in range(30))]
    fixed = ["new york times said", "New\tyork", "of the people", "w1 w1 w1 w1 w1"]
    docs = [(rng.choice(["en", "fr", None, ""]), rng.choice([" ", " ", ", "]).join(
        rng.choice([rng.choice(words), rng.choice(fixed), "a.b\r\n"]) for _ in range(rng.choice([0, 3, 60, 400])))) for _ in range(120)]
    docs += [("en", None), ("en", ""), (None, None), ("xx", "?!"), ("yy", "alone"), *[("en", docs[3][1] + " copied")] * 40]
    table = spark.createDataFrame([(b, a, 0, "mine") for a, b in docs], "text string, lang string, a int, phrase string").repartition(4)
    found = P.mine_phrases(spark, table, min_count=5 if seed == 1 else 30, top=top)
    assert sorted(map(tuple, found.collect())) == plain_phrases(docs, 5 if seed == 1 else 30, top)


def test_no_texts(spark):
    assert P.mine_phrases(spark, spark.createDataFrame([], "text string, lang string")).count() == 0
    assert P.mine_phrases(spark, spark.createDataFrame([(None, None)], "text string, lang string")).count() == 0


def test_a_task_holds_few_stored_shards(spark, monkeypatch):
    monkeypatch.setattr(P, "SHARD_BYTES", 3000)
    monkeypatch.setattr(P, "GROUP_BYTES", 40_000)
    rng = random.Random(3)
    docs = [("en", " ".join(f"w{rng.randrange(10**6)}" for _ in range(400))) for _ in range(80)]
    shards = P._store_shards(spark, P.shards_of(spark.createDataFrame(docs, "lang string, text string").coalesce(1)))
    files = [pq.ParquetFile(unquote(urlparse(f).path)).metadata for f in shards.inputFiles()]
    rows = [f.row_group(i).num_rows for f in files for i in range(f.num_row_groups)]
    assert sum(rows) == 80 and max(rows) < 30
