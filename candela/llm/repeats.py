"""Removal of word passages that appear earlier in the corpus.

A window of 20 words that starts anywhere else with the same words shares an anchor with
it: 8 words that begin, in both documents, at a position whose remainder modulo 13 is in
{0, 1, 3, 9}. Any two shifts modulo 13 meet in that set, so four positions of thirteen are
enough to find every repeat.

1. Anchors are hashed and those that occur twice or more are marked.
2. Around marked anchors the match is extended: every window that holds one is hashed as a
   whole, and all but its earliest occurrence are marked. Two hashes of 80 bits in all
   stand for the words.
3. The words under marked windows are removed.

Hashes travel as arrays per bucket, and each task first settles what repeats within it. So a
passage in a third of all documents costs one entry per task, not one per document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candela.sources.tables import read_table

WINDOW_WORDS = 20
PERIOD, COVER = 13, (0, 1, 3, 9)
_PLACES = 24  # bits of a word position in the address of an anchor; positions beyond wrap
_CHUNK = 2000  # documents hashed together
_BUCKETS_PER_PARTITION = 4
_WORD = re.compile(rb"\S+")
_ODD = np.random.default_rng(7).integers(0, 1 << 63, (2, 64), np.uint64) * np.uint64(2) + np.uint64(1)


def _words(text: str | None) -> list[bytes]:
    """Words between ASCII white space."""
    return text.encode("utf-8", "replace").split() if text else []


def _cut(text: str, stay: np.ndarray) -> str:
    """The text without the words that don't stay; all else is as it was.

    Of the white space on both sides of a cut, the one with more line breaks is kept.
    """
    data, kept = text.encode("utf-8", "replace"), np.flatnonzero(stay).tolist()
    if not kept:
        return ""
    words = [m.span() for m in _WORD.finditer(data)]
    parts = [data[:words[0][0]]]
    for a, b in zip(kept, kept[1:]):
        sides = data[words[a][1]:words[a + 1][0]], data[words[b - 1][1]:words[b][0]]
        parts += data[slice(*words[a])], max(sides, key=lambda x: x.count(b"\n"))
    return b"".join([*parts, data[slice(*words[kept[-1]])], data[words[-1][1]:]]).decode()


def _hash_words(words: list[bytes]) -> np.ndarray:
    from xxhash import xxh3_64_intdigest

    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def _hash_runs(words: np.ndarray, starts: np.ndarray, length: int, which: int = 0) -> np.ndarray:
    """Hash `length` words from each start."""
    total = np.zeros(len(starts), np.uint64)
    for k in range(length):
        total += words[starts + k] * _ODD[which, k % 64] + np.uint64(k)
    return total ^ (total >> np.uint64(29))


def _deal(buckets: np.ndarray, columns: Sequence[np.ndarray]) -> pa.RecordBatch:
    """One row per bucket, with the values that belong to it as bytes."""
    order = np.argsort(buckets, kind="stable")
    found, starts = np.unique(buckets[order], return_index=True)
    ends = [*starts[1:], len(order)]
    return pa.RecordBatch.from_arrays(
        [pa.array(found.astype(np.int64)),
         *[pa.array([c[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()) for c in (x[order] for x in columns)]],
        names=["bucket", *[f"c{i}" for i in range(len(columns))]])


def _dealt(rows: DataFrame) -> DataFrame:
    return rows.repartition("bucket").sortWithinPartitions("bucket")


def _by_bucket(batches: Iterator[pa.RecordBatch], types: Sequence[str], settled: str = "<i8") -> Iterator[list[np.ndarray]]:
    """The values of each bucket from rows sorted by bucket.

    Rows without hashes, settled before, come on their own; their second values have the type `settled`.
    """
    current, held = None, []
    for batch in batches:
        for bucket, *values in zip(*(c.to_pylist() for c in batch.columns)):
            if bucket != current and held:
                yield [np.frombuffer(b"".join(c), t) for c, t in zip(zip(*held), types)]
                held = []
            current = bucket
            if values[0]:
                held.append(values)
            else:
                yield [np.frombuffer(c, t) for c, t in zip(values, [types[0], settled, *types[2:]])]
    if held:
        yield [np.frombuffer(b"".join(c), t) for c, t in zip(zip(*held), types)]


def _first_of_equal(keys: Sequence[np.ndarray], order: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows sorted by keys, then by order; which of them start a run of equal keys, and which runs have more rows."""
    rows = np.lexsort([*reversed(order), *reversed(keys)])
    first = np.ones(len(rows), bool)
    if len(rows):
        first[1:] = np.logical_or.reduce([k[rows][1:] != k[rows][:-1] for k in keys])
    run = np.cumsum(first) - 1
    return rows, first, (np.bincount(run) > 1)[run] if len(rows) else first


def _repeats(keys: Sequence[np.ndarray], place: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The first row of each run of equal keys, and the rows whose keys are at an earlier place too."""
    rows, first, _ = _first_of_equal(keys, place)
    firsts = rows[first]
    head = firsts[np.cumsum(first) - 1]
    # Equal documents under one key have the same places, which are no repeats of themselves.
    return firsts, rows[np.logical_or.reduce([c[rows] != c[head] for c in place])]


def _runs(place: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Windows (documents, tags, starts) as runs of neighbours: document, tag, first start, length."""
    order = np.lexsort(list(reversed(place)))
    doc, tag, start = (c[order] for c in place)
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (tag[1:] != tag[:-1]) | (start[1:] != start[:-1] + 1)
    at = np.flatnonzero(new)
    return [doc[at], tag[at], start[at], np.diff([*at, len(doc)]).astype("<u4")]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, list]]:
    for batch in batches:
        for low in range(0, batch.num_rows, _CHUNK):
            yield {n: c.to_pylist() for n, c in zip(batch.schema.names, batch.slice(low, _CHUNK).columns)}


def _marked_anchors(texts: DataFrame, window: int, buckets: int) -> DataFrame:
    """Per document (by its short key) the places of anchors that occur more than once."""
    length = window - PERIOD + 1

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches):
            hashes, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for key, text in zip(chunk["_key"], chunk["_text"]):
                words = _hash_words(_words(text))
                if len(words) < window:
                    continue
                at = np.arange(len(words) - length + 1)
                at = at[np.isin(at % PERIOD, COVER)]
                hashes.append(_hash_runs(words, at, length))
                places.append((key << _PLACES) | (at & ((1 << _PLACES) - 1)))
            hashes, places = np.concatenate(hashes), np.concatenate(places)
            rows, first, many = _first_of_equal([hashes], [])
            sent, known = rows[first], places[rows[many]]
            yield _deal(hashes[sent] % np.uint64(buckets), [hashes[sent], places[sent]])
            yield _deal(known % buckets, [np.zeros((len(known), 0), np.uint64), known])

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for hashes, places in _by_bucket(batches, ("<u8", "<i8")):
            if len(hashes):
                rows, _, many = _first_of_equal([hashes], [])
                places = places[rows[many]]
            found.append(places)
            size += len(places)
            if size > 4_000_000:
                yield by_bucket(np.concatenate(found))
                found, size = [], 0
        if size:
            yield by_bucket(np.concatenate(found))

    def by_bucket(places: np.ndarray) -> pa.RecordBatch:
        return _deal((places >> _PLACES) % buckets, [places])

    def by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for places, in _by_bucket(batches, ("<i8",)):
            places = np.unique(places)
            keys, starts = np.unique(places >> _PLACES, return_index=True)
            at = (places & ((1 << _PLACES) - 1)).astype("<u4")
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys), pa.array([x.tobytes() for x in np.split(at, starts[1:])], pa.binary())],
                names=["_key", "_anchors"])

    hashed = texts.select("_key", "_text").mapInArrow(anchors, "bucket long, c0 binary, c1 binary")
    places = _dealt(hashed).mapInArrow(marked, "bucket long, c0 binary")
    return _dealt(places).mapInArrow(by_document, "_key long, _anchors binary")


def _marked_windows(candidates: DataFrame, window: int, buckets: int) -> DataFrame:
    """Per document the starts of windows whose words start earlier too."""
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches):
            parts = [[np.zeros(0, t)] for t in ("<u8", "<u8", "<u2", "<i8", "<i8", "<u4")]
            for doc, tag, text, anchors in zip(chunk["_doc"], chunk["_tag"], chunk["_text"], chunk["_anchors"]):
                words = _hash_words(_words(text))
                if len(words) < window:
                    continue
                hit = np.zeros(min(len(words), 1 << _PLACES), np.int64)
                at = np.frombuffer(anchors, "<u4")
                hit[at[at < len(hit)]] = 1
                before = np.concatenate([[0], np.cumsum(np.resize(hit, len(words)))])
                starts = np.arange(len(words) - window + 1)
                starts = starts[before[starts + PERIOD] > before[starts]]
                # Windows side by side mostly have the same least anchor, which keeps them in one bucket.
                runs = _hash_runs(words, np.arange(len(words) - window + PERIOD), window - PERIOD + 1)
                near = np.lib.stride_tricks.sliding_window_view(runs, PERIOD).min(axis=1)[starts]
                for part, values in zip(parts, (
                        near, _hash_runs(words, starts, window), _hash_runs(words, starts, window, 1) >> np.uint64(48),
                        np.full(len(starts), doc), np.full(len(starts), tag), starts)):
                    part.append(values.astype(part[0].dtype))
            near, one, two, *place = (np.concatenate(p) for p in parts)
            sent, known = _repeats([one, two], place)
            yield _deal(near[sent] % np.uint64(buckets), [c[sent] for c in (one, two, *place)])
            # What repeats here is settled.
            doc, tag, start, length = _runs([c[known] for c in place])
            yield _deal((doc ^ tag) % buckets, [np.zeros((len(doc), 0), np.uint64), length, doc, tag, start])

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for one, two, doc, tag, start in _by_bucket(batches, ("<u8", "<u2", "<i8", "<i8", "<u4"), "<u4"):
            runs = [doc, tag, start, two]
            if len(one):
                _, known = _repeats([one, two], [doc, tag, start])
                runs = _runs([c[known] for c in (doc, tag, start)])
            found.append(runs)
            size += len(runs[0])
            if size > 4_000_000:
                yield by_bucket(found)
                found, size = [], 0
        if size:
            yield by_bucket(found)

    def by_bucket(found: list[list[np.ndarray]]) -> pa.RecordBatch:
        runs = [np.concatenate(c) for c in zip(*found)]
        return _deal((runs[0] ^ runs[1]) % buckets, runs)

    def by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc, tag, *run in _by_bucket(batches, ("<i8", "<i8", "<u4", "<u4")):
            rows, first, _ = _first_of_equal([doc, tag], run)
            at = np.flatnonzero(first)
            pairs = np.split(np.stack(run, axis=1)[rows], at[1:])
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc[rows[at]]), pa.array(tag[rows[at]]),
                 pa.array([x.tobytes() for x in pairs], pa.binary())], names=["_doc", "_tag", "runs"])

    # With all columns of the texts, the last step can use the same shuffle of them.
    hashed = candidates.select("_doc", "_tag", "_text", "_anchors", "_rest") \
        .mapInArrow(windows, "bucket long, c0 binary, c1 binary, c2 binary, c3 binary, c4 binary")
    runs = _dealt(hashed).mapInArrow(marked, "bucket long, c0 binary, c1 binary, c2 binary, c3 binary")
    return _dealt(runs).mapInArrow(by_document, "_doc long, _tag long, runs binary") \
        .groupBy(_short_key().alias("_key")).agg(F.collect_list(F.struct("_doc", "_tag", "runs")).alias("_windows"))


def _short_key() -> Column:
    return F.shiftrightunsigned(F.xxhash64("_doc", "_tag"), _PLACES + 1)


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """All columns of `docs` with repeated words cut from the text, plus n_words and n_removed.

    A word goes if it is under a window whose words also start earlier: in a document with a
    smaller key, or further up in the same one. Windows are judged on the texts as given. Texts
    that lose no word stay as they are, null ones too. Rows that share a key are ordered by a 64-bit hash of
    their text. Of equal texts under one key, one counts as the first. Null keys come first. `window` is 14 to 64 words.
    """
    if not PERIOD < window <= 64:
        raise ValueError("a window has 14 to 64 words")
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions")) * _BUCKETS_PER_PARTITION
    content = F.col(text).cast("string")
    others = [F.col(f"`{c}`") for c in docs.columns if c != text]
    texts = docs.select(
        F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63))).alias("_doc"),
        F.xxhash64(content).alias("_tag"), content.alias("_text"), F.struct(*others).alias("_rest")) \
        .select(_short_key().alias("_key"), "*")

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, _CHUNK):
                part = batch.slice(low, _CHUNK)
                rows = []
                for doc, tag, content, marks, copy in zip(
                        *(part[c].to_pylist() for c in ("_doc", "_tag", "_text", "_windows", "_copy"))):
                    words = _words(content)
                    if copy > 1 and len(words) >= window:  # all its windows are in the first copy
                        rows.append(("", len(words), len(words)))
                        continue
                    runs = b"".join(m["runs"] for m in marks or () if (m["_doc"], m["_tag"]) == (doc, tag))
                    if not runs:
                        rows.append((content, len(words), 0))
                        continue
                    edges = np.zeros(len(words) + 1, np.int64)
                    start, length = np.frombuffer(runs, "<u4").reshape(-1, 2).astype(np.int64).T
                    np.add.at(edges, start, 1)
                    np.add.at(edges, start + length - 1 + window, -1)
                    stay = np.cumsum(edges[:-1]) == 0
                    rows.append((_cut(content, stay), len(words), int((~stay).sum())))
                yield pa.RecordBatch.from_arrays(
                    [part["_rest"], *[pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.int64(), pa.int64()))]],
                    names=["_rest", "_kept", "n_words", "n_removed"])

    marked = _marked_anchors(texts, window, buckets)
    windows = _marked_windows(texts.join(marked, "_key"), window, buckets)
    rest = texts.schema["_rest"].dataType.simpleString()
    # The join has dealt the rows by _key already, so numbering equal ones takes no other shuffle.
    copy = F.row_number().over(Window.partitionBy("_key", "_doc", "_tag").orderBy("_tag"))
    return texts.join(windows, "_key", "left").select("_doc", "_tag", "_text", "_windows", "_rest", copy.alias("_copy")) \
        .mapInArrow(kept, f"_rest {rest}, _kept string, n_words long, n_removed long") \
        .select(*[F.col("_kept").alias(text) if c == text else F.col(f"_rest.`{c}`") for c in docs.columns
                  if c not in ("n_words", "n_removed")], "n_words", "n_removed")


def remove_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeated passages from the documents table: words, removed words and SHA-256 of the rest.

    The digest is of the kept words with single spaces between them.
    """
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t\n\x0B\f\r]+", " "))
    return remove_repeats(read_table(spark, sf_dir, "documents").select("doc_id", "text")) \
        .select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
