"""License scan: short notices in whole texts, found even when some characters differ.

A notice may differ from its text by a number of edits that grows with its length. Cut into one
piece more than that, it has at least one piece without any edit. So the exact places of all
pieces, found in one pass over a text, lead to every possible match, and only there the regex
library compares the whole notice.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm.words import plain_words
from candela.sources.tables import read_table

# One edit is allowed for so many characters of a notice.
CHARACTERS_PER_EDIT = 12

# Names of licenses. Places where their words stand unchanged are counted on their own.
NAMES = (
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
)
# Sentences that grant a license or refer to one without one of the names above.
SENTENCES = (
    ("gnu lesser general public license", "lgpl"),
    ("gnu affero general public license", "agpl"),
    ("mozilla public license", "mpl"),
    ("eclipse public license", "epl"),
    ("creative commons attribution", "cc-by"),
    ("redistribution and use in source and binary forms with or without modification are permitted", "bsd"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software", "mit"),
    ("permission to use copy modify and or distribute this software for any purpose", "isc"),
    ("this is free and unencumbered software released into the public domain", "unlicense"),
    ("all rights reserved", "all-rights-reserved"),
)

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


class Match(NamedTuple):
    """A notice found in a text: its number, its first and last character there, and the edits between both."""

    notice: int
    start: int
    end: int
    edits: int


class NoticeFinder:
    """Find notices in texts of single-spaced lower-case words."""

    def __init__(self, notices: Sequence[str], per_edit: int = CHARACTERS_PER_EDIT):
        import ahocorasick
        import regex

        self.notices = [plain_words(n.encode()).decode() for n in notices]
        self.edits = [len(n) // per_edit for n in self.notices]
        self._patterns = [regex.compile(rf"(?b)(?<= )(?:{regex.escape(n)}){{e<={k}}}(?= )")
                          for n, k in zip(self.notices, self.edits)]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for number, (notice, edits) in enumerate(zip(self.notices, self.edits)):
            cuts = [i * len(notice) // (edits + 1) for i in range(edits + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces.setdefault(notice[a:b], []).append((number, b))
        self._pieces = ahocorasick.Automaton()
        for piece, owners in pieces.items():
            self._pieces.add_word(piece, owners)
        self._pieces.make_automaton()
        self._compare = lru_cache(maxsize=100_000)(self._compare_part)

    def _compare_part(self, number: int, part: str) -> tuple[int, int, int] | None:
        found = self._patterns[number].search(part)
        return found and (*found.span(), sum(found.fuzzy_counts))

    def find(self, words: str) -> list[Match]:
        """Matches in order of notice and place; of two that overlap, the one with fewer edits stays."""
        padded, found = f" {words} ", set()
        for last, owners in self._pieces.iter(padded):
            for number, end in owners:
                notice, spare = self.notices[number], self.edits[number]
                start = last + 1 - end
                if start > 0 and padded.startswith(f" {notice} ", start - 1):
                    found.add(Match(number, start - 1, start - 1 + len(notice), 0))
                elif spare:
                    low = max(0, start - spare - 1)
                    if near := self._compare(number, padded[low:start + len(notice) + spare + 1]):
                        found.add(Match(number, low + near[0] - 1, low + near[1] - 1, near[2]))
        kept: list[Match] = []
        for match in sorted(found):
            if kept and kept[-1].notice == match.notice and match.start < kept[-1].end:
                if match.edits < kept[-1].edits:
                    kept[-1] = match
            else:
                kept.append(match)
        return kept


_FOUND = ("doc_id long, n_words long, "
          "notices array<struct<notice: int, edits: int, first_word: long, last_word: long, start: long, end: long>>")


def find_notices(docs: DataFrame, notices: Sequence[str], key: str = "doc_id", text: str = "text",
                 per_edit: int = CHARACTERS_PER_EDIT) -> DataFrame:
    """doc_id, n_words and the notices found in every whole text, one row per row of `docs`.

    Each match has the number of its notice, its edits, its first and last word (from 0) and the place of
    those words in the text (code points, end exclusive). A match begins and ends with whole words. Null and
    empty texts have no words; null keys, repeated rows and other columns don't matter.
    """
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = NoticeFinder(notices, per_edit)
        for batch in batches:
            counts, matches = [], []
            for value in batch.column(1):
                data = value.as_py()
                words = plain_words(data).decode("utf-8", "replace")
                counts.append(words.count(" ") + 1 if words else 0)
                matches.append(_places(finder.find(words), words, data) if words else [])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(matches, _MATCHES)],
                                             names=["doc_id", "n_words", "notices"])

    return docs.select(F.col(key).cast("long"), F.col(text).cast("string").cast("binary")).mapInArrow(found, _FOUND)


_MATCHES = pa.list_(pa.struct([("notice", pa.int32()), ("edits", pa.int32()), ("first_word", pa.int64()),
                               ("last_word", pa.int64()), ("start", pa.int64()), ("end", pa.int64())]))


def _places(matches: list[Match], words: str, data: bytes) -> list[dict]:
    """The matches with their words and their places in the text itself."""
    if not matches:
        return []
    spans = [m.span() for m in _WORD.finditer(data.decode("utf-8", "replace"))]
    rows, at, word = [], 0, 0
    for match in sorted(matches, key=lambda m: (m.start, m.notice)):
        word += words.count(" ", at, match.start)
        at = match.start
        last = word + words.count(" ", match.start, match.end)
        rows.append({"notice": match.notice, "edits": match.edits, "first_word": word, "last_word": last,
                     "start": spans[word][0], "end": spans[last][1]})
    return rows


def scan_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licenses that the documents table refers to: names word for word, and all notices with small differences."""
    notices = [*NAMES, *SENTENCES]
    labels = F.array(*[F.lit(label) for _, label in notices])
    lengths = F.array(*[F.lit(len(text)) for text, _ in notices])
    found = find_notices(read_table(spark, sf_dir, "documents"), [text for text, _ in notices])
    named = F.filter("notices", lambda m: (m["edits"] == 0) & (m["notice"] < len(NAMES)))

    def joined(matches: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: F.get(labels, m["notice"])))), ",")

    surest = F.array_max(F.transform("notices", lambda m: 1 - m["edits"] / F.get(lengths, m["notice"])))
    return found.withColumn("named", named).select(
        "doc_id", "n_words", F.size("named").cast("long").alias("n_base"),
        F.array_min("named.first_word").alias("first_word"), F.array_max("named.first_word").alias("last_word"),
        joined("named").alias("base_labels"), joined("notices").alias("labels"),
        F.coalesce(surest, F.lit(0.0)).alias("score"), "notices")
