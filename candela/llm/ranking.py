"""Ranked lexical search over whole documents with bit-sliced signatures.

The index holds blocks of documents. A block is a table of bits with a column per document and a row
(slice) per hash value. Each word of a document sets a few bits of its column, and so does each power of
two that its count exceeds. Joined by AND, a word's slices tell for all documents of a block at once
which of them may hold it, and about how often; they never miss one. Summed with the weights of a
query's words, they bound every score from above.

A search scores the documents with the highest bounds first. The k-th best of those scores
excludes all documents whose bound is lower. Every other document is scored exactly from its text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candela.llm.words import count_words, in_portions
from candela.session import materialize
from candela.sources.tables import read_table

TOP = 10
# Bits of a signature for each thing it records, and how many of them each sets.
BITS, HASHES = 12, 4
# A word has one record for each of these counts that it reaches in a document.
REACHED = np.array([1, 2, 3, 5, 9, 17, 33, 65])
# The highest count with the same records; the last one has no limit.
_AT_MOST = [1, 2, 4, 8, 16, 32, 64, None]
BLOCK_DOCS = 1024
BLOCK_BITS = 1 << 25
# Queries are searched in runs of about so many words, which is what a task is sent.
QUERY_WORDS = 50_000


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _hashes(words: pa.Array) -> np.ndarray:
    from xxhash import xxh64_intdigest

    return np.fromiter(map(xxh64_intdigest, words.to_pylist()), "u8", len(words))


def _slices(hashes: np.ndarray, level: np.ndarray | int, width: int) -> np.ndarray:
    """The slices that a record sets, one row per record."""
    mixed = _mixed(hashes + np.asarray(level, "u8") * np.uint64(0x9E3779B97F4A7C15))
    step = (mixed >> np.uint64(32)) | np.uint64(1)
    return (((mixed & np.uint64(0xFFFFFFFF))[:, None] + np.arange(HASHES, dtype="u8") * step[:, None])
            % np.uint64(width)).astype(np.int64)


def _length_norm(length: int, docs: int, words: int) -> int:
    return 100 - 90 + (90 * length * docs) // words


_INDEX = "keys binary, lengths binary, width int, slices binary, docs long, words long, word string, df long"


def build_index(spark: SparkSession, docs: DataFrame, text: str = "text") -> DataFrame:
    """Signatures of all documents with words, in blocks, and per word the number of documents that hold it.

    A document's key is a hash of its text, so copies share one. Documents of a block have about equally many
    records, so that a long document doesn't widen the signatures of short ones.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_portions(batch.column(1)):
                keys = batch.column(0)[part].to_numpy()
                found = count_words(batch.column(1)[part])
                yield _rows(word=found.words.take(pa.array(np.unique(found.word))), df=np.unique(found.word, return_counts=True)[1])
                yield from _signed(keys, found)

    hashed = docs.select(F.xxhash64(F.col(text).cast("string")), F.col(text).cast("string").cast("binary"))
    return materialize(spark, hashed.mapInArrow(blocks, _INDEX), "signatures", compression="zstd")


def _rows(**columns) -> pa.RecordBatch:
    """Index rows that fill only some columns."""
    schema = pa.schema([("keys", pa.binary()), ("lengths", pa.binary()), ("width", pa.int32()), ("slices", pa.binary()),
                        ("docs", pa.int64()), ("words", pa.int64()), ("word", pa.string()), ("df", pa.int64())])
    size = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays([
        pc.cast(pa.array(columns[f.name]), f.type) if f.name in columns else pa.nulls(size, f.type) for f in schema],
        schema=schema)


def _signed(keys: np.ndarray, found) -> Iterator[pa.RecordBatch]:
    levels = np.searchsorted(REACHED, found.count, "right")
    records = np.bincount(found.text, levels, len(keys)).astype(np.int64)
    hashes, starts = _hashes(found.words), np.searchsorted(found.text, np.arange(len(keys) + 1))
    grade = np.ceil(np.log2(np.maximum(records, 8))).astype(int)
    for size in np.unique(grade[records > 0]):
        members, width = np.flatnonzero((grade == size) & (records > 0)), BITS << int(size)
        step = max(8, min(BLOCK_DOCS, BLOCK_BITS // width))
        for low in range(0, len(members), step):
            chosen = members[low:low + step]
            columns = -len(chosen) % 8 + len(chosen)
            bits = np.zeros((width, columns), bool)
            entries = np.concatenate([np.arange(starts[i], starts[i + 1]) for i in chosen])
            column = np.repeat(np.arange(len(chosen)), starts[chosen + 1] - starts[chosen])
            for level in range(levels[entries].max()):
                has = levels[entries] > level
                at = _slices(hashes[found.word[entries[has]]], level, width)
                bits[at, column[has][:, None]] = True
            yield _rows(keys=[keys[chosen].astype("<i8").tobytes()], lengths=[found.lengths[chosen].astype("<i8").tobytes()],
                        width=[width], slices=[np.packbits(bits, axis=1).tobytes()], docs=[len(chosen)],
                        words=[int(found.lengths[chosen].sum())])


class Queries(NamedTuple):
    """A run of queries with the weights of their words and what is known of all documents."""

    ids: list[int | None]
    words: pa.Array
    hashes: np.ndarray
    weights: np.ndarray
    query: np.ndarray  # query and word of each pair that belongs together
    word: np.ndarray
    docs: int
    total: int

    def bounds(self, lengths: np.ndarray, width: int, slices: bytes) -> np.ndarray:
        """The highest score that each query (row) may give each document of a block (column)."""
        table = np.frombuffer(slices, "u1").reshape(width, -1)
        norm = np.array([_length_norm(int(n), self.docs, self.total) for n in lengths])
        # Sums of weights stay below 2**53, so they are exact.
        weighted = np.zeros((len(self.ids), len(self.words)))
        weighted[self.query, self.word] = self.weights[self.word]
        best, last = np.zeros((len(self.ids), len(lengths)), np.int64), 0
        live, held = np.arange(len(self.words)), None
        for level, most in enumerate(_AT_MOST):
            at = _slices(self.hashes[live], level, width)
            bits = np.bitwise_and.reduce(table[at], axis=1)
            held = bits if held is None else held & bits
            some = held.any(axis=1)
            live, held = live[some], held[some]
            if not len(live):
                break
            value = 1_000_000 if most is None else (1_000_000_000 * most) // (1000 * most + 8 * norm)
            present = np.unpackbits(held, axis=1)[:, :len(lengths)].astype(float)
            best += (weighted[:, live] @ present).astype(np.int64) * (value - last)
            last = value
        return best

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The exact score of each query (row) for each whole text (column)."""
        found = count_words(texts)
        own = pc.index_in(found.words, self.words).fill_null(-1).to_numpy()[found.word]
        text, word, tf = found.text[own >= 0], own[own >= 0], found.count[own >= 0]
        norm = np.array([_length_norm(int(n), self.docs, self.total) for n in found.lengths])
        value = self.weights[word] * ((1_000_000_000 * tf) // (1000 * tf + 8 * norm[text]))
        # Every query that holds a word gets its value.
        order = np.argsort(self.word, kind="stable")
        first, last = (np.searchsorted(self.word[order], word, side) for side in ("left", "right"))
        times = last - first
        entry = np.repeat(first - np.r_[0, np.cumsum(times)[:-1]], times) + np.arange(times.sum())
        cell = self.query[order][entry] * len(texts) + np.repeat(text, times)
        sums = np.bincount(cell, np.repeat(value, times), len(self.ids) * len(texts))
        return sums.astype(np.int64).reshape(len(self.ids), len(texts))


def _queries(spark: SparkSession, index: DataFrame, items: list[tuple[int | None, list[str]]]) -> Queries:
    """The given queries, each with its distinct words; only words that some document holds count."""
    total = index.agg(F.sum("docs"), F.sum("words")).first()
    asked = spark.createDataFrame(pa.table({"word": pa.array(sorted({w for _, words in items for w in words}), pa.string())}))
    counts = index.where("df is not null").select("word", "df").join(F.broadcast(asked), "word") \
        .groupBy("word").agg(F.sum("df").alias("df")).toArrow()
    known, docs = counts["word"].to_pylist(), total[0] or 0
    number = {w: i for i, w in enumerate(known)}
    pairs = [(q, number[w]) for q, (_, words) in enumerate(items) for w in words if w in number]
    query, word = np.array(pairs, np.int64).reshape(-1, 2).T
    weights = [math.floor(1000 * math.log((2 * docs + 2) / (2 * df + 1))) for df in counts["df"].to_pylist()]
    words = pa.array(known, pa.large_string())
    return Queries([i for i, _ in items], words, _hashes(words), np.array(weights, np.int64), query, word, docs, total[1] or 0)


def _highest(rows: list[np.ndarray], count: int) -> list[np.ndarray]:
    """Of (query, value, id, ...) columns, each query's first `count` by descending value, then ascending id."""
    order = np.lexsort((rows[2], -rows[1], rows[0]))
    rows = [r[order] for r in rows]
    place = np.arange(len(order)) - np.searchsorted(rows[0], rows[0])
    return [r[place < count] for r in rows]


def _promising(index: DataFrame, queries: Queries, least: np.ndarray | None, top: int) -> DataFrame:
    """Keys of documents whose bound reaches `least` for some query; without it, of each query's highest bounds."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros(0, np.int64)] * 3
        for batch in batches:
            for row in batch.to_pylist():
                key, lengths = (np.frombuffer(row[c], "<i8") for c in ("keys", "lengths"))
                bounds = queries.bounds(lengths, row["width"], row["slices"])
                if least is not None:
                    found = np.unique(key[(bounds >= least[:, None]).any(axis=0)])
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (found, found, found)], names=["query", "bound", "key"])
                    continue
                near = np.argpartition(-bounds, min(top, len(key)) - 1, axis=1)[:, :top]
                query, value = np.repeat(np.arange(len(near)), near.shape[1]), np.take_along_axis(bounds, near, 1).ravel()
                new = [x[value > 0] for x in (query, value, key[near.ravel()])]
                best = _highest([np.concatenate(x) for x in zip(best, new)], top)
        if least is None:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in best], names=["query", "bound", "key"])

    found = index.where("keys is not null").select("keys", "lengths", "width", "slices") \
        .mapInArrow(keys, "query long, bound long, key long")
    if least is None:
        order = Window.partitionBy("query").orderBy(F.desc("bound"), "key")
        found = found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= top)
    return found.select("key").distinct()


def _scored(spark: SparkSession, docs: DataFrame, keys: DataFrame, queries: Queries, least: np.ndarray, top: int) -> DataFrame:
    """The `top` best of the documents with the given keys for each query, scored from whole texts.

    The keys are stored first, so that Spark knows their size when it joins them to the texts.
    """
    def best_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros(0, np.int64)] * 4
        for batch in batches:
            ids = batch.column(0)
            nameless = ids.is_null().to_numpy(zero_copy_only=False)
            names = ids.fill_null(np.iinfo(np.int64).max).to_numpy()
            for part in in_portions(batch.column(1), 4 << 20):
                scores = queries.scores(batch.column(1)[part])
                query, doc = np.nonzero(scores >= least[:, None])
                new = [query, scores[query, doc], names[part][doc], nameless[part][doc]]
                best = _highest([np.concatenate(x) for x in zip(best, new)], top)
        query, score, name, none = best
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(name, mask=none.astype(bool)), pa.array(score)],
                                         names=["query", "doc_id", "score"])

    found = docs.join(materialize(spark, keys, "candidates"), F.xxhash64("text") == F.col("key"), "left_semi") \
        .select("doc_id", F.col("text").cast("binary")).mapInArrow(best_of, "query long, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _runs(items: DataFrame) -> Iterator[list[tuple[int | None, list[str]]]]:
    """Queries in runs of bounded size, each with its distinct words."""
    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = count_words(batch.column(1))
            ends = np.searchsorted(found.text, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(
                pa.array(ends), found.words.take(pa.array(found.word)).cast(pa.string()))], names=["id", "words"])

    run, size = [], 0
    for row in items.mapInArrow(words, "id long, words array<string>").toLocalIterator():
        run.append((row["id"], row["words"]))
        size += 1 + len(row["words"])
        if size > QUERY_WORDS:
            yield run
            run, size = [], 0
    yield run


def rank_documents(spark: SparkSession, docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                   item_key: str = "item_id", item_text: str = "text", top: int = TOP) -> DataFrame:
    """item_id, rank, doc_id and score of each item's `top` best documents with a score above 0.

    Null and empty texts have no words, so they neither match nor count. Repeated documents are ranked one by
    one, equal scores by doc_id with nulls last. Repeated items are answered one by one, also without an id.
    """
    docs = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    items = items.select(F.col(item_key).cast("long"), F.col(item_text).cast("string").cast("binary"))
    index, answers = build_index(spark, docs), []
    for run in _runs(items):
        queries = _queries(spark, index, run)
        some = np.ones(len(run), np.int64)
        first = _scored(spark, docs, _promising(index, queries, None, 2 * top), queries, some, top)
        least = some.copy()
        for row in first.where(F.col("rank") == top).collect():
            least[row["query"]] = row["score"]
        found = _scored(spark, docs, _promising(index, queries, least, top), queries, least, top)
        ids = spark.createDataFrame(pa.table({"query": np.arange(len(run)), "item_id": pa.array(queries.ids, pa.int64())}))
        answers.append(materialize(spark, found.join(F.broadcast(ids), "query"), "ranked"))
    both = answers[0]
    for more in answers[1:]:
        both = both.unionByName(more)
    return both.select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")


def rank_for_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents that share most with each benchmark item."""
    return rank_documents(spark, read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
