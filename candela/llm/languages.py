"""Language identification in two steps: first the family, then the languages within it.

Both steps use linear support vector machines on hashed letter sequences of whole texts.
One machine per family tells it from the rest. Within a family one machine per pair of
languages separates what is closely related, and the language that wins most pairs counts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.sources.tables import read_table

UNKNOWN = "und"
FEATURES = 4096
# The machines are fitted on at most about so many labelled texts of each language, spread evenly by a hash.
TEXTS_PER_LANGUAGE = 800
# With many languages each has fewer, so that the driver holds about so many texts at most, 16 KB each.
TEXTS_IN_ALL = 16_000
# Languages of one family; any other language is a family of its own.
FAMILIES = {
    "da": "germanic", "de": "germanic", "en": "germanic", "nl": "germanic", "no": "germanic", "sv": "germanic",
    "ca": "romance", "es": "romance", "fr": "romance", "it": "romance", "pt": "romance", "ro": "romance",
    "bg": "slavic", "cs": "slavic", "pl": "slavic", "ru": "slavic", "sk": "slavic", "uk": "slavic",
}
_LETTER = re.compile(r"[^\W\d_]")  # and signs such as ² and ½, which aren't letters


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x10000)])


def text_features(text: str | None) -> np.ndarray | None:
    """Unit vector of the one to three letter sequences of a whole text; None without letters."""
    if not text or not any(m[0].isalpha() for m in _LETTER.finditer(text)):
        return None
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")
    # Whatever is no letter ends a word; beyond the basic plane all characters count as letters.
    points = np.where(_letters()[np.minimum(points, 0xFFFF)] | (points > 0xFFFF), points, 32).astype(np.uint32)
    points = np.concatenate([[np.uint32(32)], points, [np.uint32(32)]]).astype(np.uint32)
    one = points * np.uint32(0x9E3779B1)
    two = (one[:-1] ^ (points[1:] * np.uint32(0x85EBCA6B))) * np.uint32(0xC2B2AE35)
    three = (two[:-1] ^ (points[2:] * np.uint32(0x27D4EB2F))) * np.uint32(0x165667B1)
    counts = np.zeros(FEATURES)
    for grams in (one[1:-1], two, three):
        counts += np.bincount(grams[points[1:len(grams) + 1] != 32] >> np.uint32(20), minlength=FEATURES)
    counts = np.sqrt(counts)
    return (counts / max(np.linalg.norm(counts), 1e-9)).astype("<f4")


def fit_machine(x: np.ndarray, y: np.ndarray, cost: float = 10.0, steps: int = 150) -> np.ndarray:
    """Weights, the bias last, of a linear machine with squared hinge loss; y is +1 or -1.

    Both sides weigh the same, however many texts they have.
    """
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    weight = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1)) * cost
    w = v = np.zeros(x.shape[1], x.dtype)
    step = 1 / (1 + 4 * cost)  # rows have length sqrt(2)
    for k in range(steps):
        slack = np.maximum(0, 1 - y * (x @ v))
        new = v - step * (v - 2 * x.T @ (weight * y * slack).astype(x.dtype))
        w, v = new, new + k / (k + 3) * (new - w)
    return w


class LanguageModel:
    """Machines for families and for the pairs of languages in each."""

    def __init__(self, x: np.ndarray, languages: np.ndarray, families: Mapping[str, str]):
        of = np.array([families.get(a, a) for a in languages])
        self.families = sorted(set(of))
        self._family = [fit_machine(x, np.where(of == f, 1, -1)) for f in self.families] if len(self.families) > 1 else []
        self.members = {f: sorted(set(languages[of == f])) for f in self.families}
        self._pairs = {}
        for members in self.members.values():
            for a, b in combinations(members, 2):
                rows = (languages == a) | (languages == b)
                self._pairs[a, b] = fit_machine(x[rows], np.where(languages[rows] == a, 1, -1))

    def predict(self, features: np.ndarray | None) -> tuple[str | None, float]:
        """The language and a score from 0 to 1; und and 0 without letters, None and 0 without a fitted language."""
        if features is None:
            return UNKNOWN, 0.0
        if not self.families:
            return None, 0.0
        margins = [float(features @ w[:-1] + w[-1]) for w in self._family]
        family = self.families[int(np.argmax(margins))] if margins else self.families[0]
        sure, wins = [max(margins)] if margins else [], dict.fromkeys(self.members[family], 0.0)
        for a, b in combinations(self.members[family], 2):
            w = self._pairs[a, b]
            margin = float(features @ w[:-1] + w[-1])
            wins[a if margin > 0 else b] += 1 + min(abs(margin), 100) / 1e4  # margins break ties
            sure.append(abs(margin))
        return max(wins, key=wins.__getitem__), float(1 / (1 + np.exp(-2 * min(sure, default=0))))


def fit_languages(spark: SparkSession, labelled: DataFrame, text: str = "text", language: str = "lang",
                  families: Mapping[str, str] = FAMILIES, per_language: int = TEXTS_PER_LANGUAGE,
                  in_all: int = TEXTS_IN_ALL) -> LanguageModel:
    """Fit the machines on a bounded part of the rows that have a text and a language.

    About `per_language` different texts of each language are chosen, or an equal part of `in_all` if that
    is less, however many copies a text has.
    Executors turn whole texts into feature vectors; only those of the chosen texts are gathered.
    """
    rows = labelled.select(F.col(text).cast("string").alias("text"), F.col(language).cast("string").alias("lang")) \
        .where("text is not null and lang is not null").withColumn("hash", F.xxhash64("text"))
    counts = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.approx_count_distinct("hash").alias("n")).collect()}
    if not counts:
        return LanguageModel(np.zeros((0, FEATURES), "f4"), np.zeros(0, str), families)
    per_language = min(per_language, in_all / len(counts))
    share = F.create_map(*[F.lit(v) for k, n in counts.items() for v in (k, min(1.0, per_language / n))])
    chance = F.pmod("hash", F.lit(1 << 20)) / float(1 << 20)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(a, v.tobytes()) for t, a in zip(*(c.to_pylist() for c in batch.columns))
                     if (v := text_features(t)) is not None]
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], kind) for i, kind in
                                              enumerate((pa.string(), pa.binary()))], names=["lang", "features"])

    chosen = rows.where(chance < share[F.col("lang")]).dropDuplicates(["lang", "hash"]).select("text", "lang")
    sample = chosen.mapInArrow(features, "lang string, features binary").toArrow()
    x = np.frombuffer(b"".join(sample["features"].to_pylist()), "<f4").reshape(-1, FEATURES)
    return LanguageModel(x, np.array(sample["lang"].to_pylist(), str), families)


def add_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """All columns of `docs` with lang_pred and score, from the whole text alone; one of those names is replaced."""
    from pyspark.sql.types import DoubleType, StringType, StructField, StructType

    kept = docs.drop("lang_pred", "score")
    at = kept.columns.index(text)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(text_features(t.as_py())) for t in batch.column(at)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([a for a, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())],
                names=[*batch.schema.names, "lang_pred", "score"])

    return kept.mapInArrow(predicted, StructType([
        *kept.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())]))


def is_held_out(key: str = "doc_id") -> Column:
    """A third of the documents, by a hash of their key, that no machine is fitted on; null keys aren't among them."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 3 == 1, F.lit(False))


def identify_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of the documents table with machines fitted on two thirds of it."""
    docs = read_table(spark, sf_dir, "documents")
    model = fit_languages(spark, docs.where(~is_held_out()))
    return add_language(docs.select("doc_id", "text"), model).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score")
