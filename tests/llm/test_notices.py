"""License notices against a comparison of every run of words."""

from __future__ import annotations

import random
import re

from candela.llm import notices as N
from candela.llm.words import plain_words

SCHEMA = "doc_id long, text string, n_words string, notices int"


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def within_reach(words: list[str], notice: str, edits: int) -> set[tuple[int, int]]:
    """Runs of whole words at most `edits` away from a notice."""
    runs = ((i, j) for i in range(len(words)) for j in range(i + 1, len(words) + 1))
    return {(i, j) for i, j in runs if abs(len(" ".join(words[i:j])) - len(notice)) <= edits
            and distance(" ".join(words[i:j]), notice) <= edits}


def test_every_close_run_of_words_is_found():
    rng = random.Random(3)
    texts = ["apache license", "gnu general public license", "cc by", "all rights reserved now"]
    finder = N.NoticeFinder(texts)
    assert finder.edits == [1, 2, 0, 1]
    hits = 0
    for _ in range(1500):
        parts = []
        for text in rng.choices([*texts, "a", "license", "the general public", "gnu"], k=rng.randint(1, 4)):
            letters = list(text)
            for _ in range(rng.randint(0, 3)):  # change, drop or add a letter
                at = rng.randrange(len(letters) + 1)
                letters[at:at + rng.randint(0, 1)] = rng.choice(["", "x", " ", "é"])
            parts.append("".join(letters))
        words = " ".join(parts).split()
        line, found = " ".join(words), finder.find(" ".join(words))
        for number, text in enumerate(texts):
            expected = within_reach(words, text, finder.edits[number])
            mine = {(line.count(" ", 0, m.start), line.count(" ", 0, m.end) + 1) for m in found if m.notice == number}
            assert mine <= expected, (line, text)
            # Whatever is close enough is found, or overlaps a match that is.
            assert all(any(i < d and c < j for c, d in mine) for i, j in expected), (line, text)
            hits += len(mine)
        for m in found:
            assert m.edits == distance(line[m.start:m.end], texts[m.notice])
    assert hits > 500


def test_scan_of_documents(spark, scratch):
    # Invented notices: split over lines, misspelled, repeated, in capitals, and none.
    texts = [None, "", "?!", "The MIT\nLicense; mit license! submit license", "Apache Licence, GNU Generel Public License",
             "é CC-BY 4.0 (cc by)", "commit licenses", "ALL RIGHTS RESERVD", "x" * 100_000 + " mit license"]
    rows = [(i, t, "mine", 1) for i, t in enumerate(texts)] + [(3, texts[3], "mine", 1), (None, "cc by", None, None)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{scratch}/documents.parquet")
    found = N.scan_licenses(spark, scratch).collect()
    assert len(found) == len(rows)
    of = {r["doc_id"]: tuple(r)[1:7] for r in found}
    nothing = (0, None, None, "", "")
    assert of == {
        0: (0, *nothing), 1: (0, *nothing), 2: (0, *nothing), 3: (7, 2, 1, 3, "mit", "mit"), 4: (6, *nothing[:4], "apache,gpl"),
        5: (7, 2, 1, 5, "cc-by", "cc-by"), 6: (2, *nothing), 7: (3, *nothing[:4], "all-rights-reserved"),
        8: (3, 1, 1, 1, "mit", "mit"), None: (2, 1, 0, 0, "cc-by", "cc-by")}
    for row in found:
        text = texts[row["doc_id"]] if row["doc_id"] is not None else "cc by"
        assert all(0 <= row["score"] <= 1 for row in found)
        for m in row["notices"]:
            span = text[m["start"]:m["end"]]
            assert plain_words(span.encode()).decode().split() == re.findall(
                r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())[m["first_word"]:m["last_word"] + 1]
    assert N.find_notices(spark.createDataFrame([], SCHEMA), ["cc by"]).count() == 0
