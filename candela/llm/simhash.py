"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in at most 3 of 64 bits agree on at least two of five
blocks, so every such pair meets under one of the ten pairs of blocks. Within a
pair of blocks only the fingerprints that share its 25 or 26 bits are compared.
Equal fingerprints are one node from the start, whatever their number.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm.components import connected_components
from candela.session import materialize
from candela.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
_SEED = 42


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles of a whole text, A-Z lower-cased; 0 without words.

    A bit is 1 if it is set in more than half of the shingles' XXH64 values.
    A text of fewer words is one shingle.
    """
    from xxhash import xxh64_intdigest

    found = text.encode("utf-8", "replace").lower().split() if text else []
    if not found:
        return 0
    shingles = map(b" ".join, zip(*(found[i:] for i in range(words)))) if len(found) > words else [b" ".join(found)]
    hashes = np.fromiter((xxh64_intdigest(x, _SEED) for x in shingles), "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].view("u1").reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def _blocks(max_bits: int) -> list[int]:
    """Masks, one of which covers only equal bits of any two fingerprints within `max_bits`."""
    cuts = [round(i * 64 / (max_bits + 2)) for i in range(max_bits + 3)]
    parts = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(cuts, cuts[1:])]
    return [a | b for a, b in combinations(parts, 2)]


def _close(prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """A spanning set of links between distinct fingerprints at most `max_bits` apart.

    A search from each fingerprint takes in what it reaches, so a dense group
    costs few comparisons and gives one link per member instead of all pairs.
    """
    rest = prints
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            near = np.bitwise_count(rest ^ at) <= max_bits
            if near.any():
                found = rest[near]
                yield np.full(len(found), at), found
                queue.extend(found)
                rest = rest[~near]


def near_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within `max_bits` of each other.

    `prints` has one column of distinct signed 64-bit fingerprints. They are
    spread by block and sorted, and each task streams through its blocks.
    """
    masks = _blocks(max_bits)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((0, 3), np.int64)
        for batch in _with_end(batches):
            if batch is not None:
                held = np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns], axis=1)])
            if not len(held):
                continue
            new = np.flatnonzero(np.r_[True, (held[1:, :2] != held[:-1, :2]).any(axis=1)])
            ends = np.r_[new[1:], len(held)]
            if batch is not None:  # the last group may go on in the next batch
                rest = held[new[-1]:]
                new, ends = new[:-1], ends[:-1]
            else:
                rest = held[:0]
            found = [x for a, b in zip(new[ends - new > 1], ends[ends - new > 1])
                     for x in _close(held[a:b, 2], max_bits)]
            held = rest
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(side)) for side in zip(*found)], names=["a", "b"])

    name = prints.columns[0]
    keyed = prints.select(F.posexplode(F.array(*[F.col(name).bitwiseAND(F.lit(m)) for m in signed]))
                          .alias("block", "bits"), F.col(name).alias("print"))
    return (keyed.select(F.col("block").cast("long"), "bits", "print")
            .repartition("block", "bits").sortWithinPartitions("block", "bits", "print")
            .mapInArrow(links, "a long, b long"))


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def simhash_groups(spark: SparkSession, docs: DataFrame, key: str = "doc_id", text: str = "text",
                   words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every document.

    component_id is the smallest key reachable over links of at most `max_bits`
    differing bits. Null and empty texts have fingerprint zero and are linked like any
    other. Rows with a null key get a result too, but never name a component
    unless no other row is in it. Repeated rows give repeated results.
    """
    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(x.as_py(), words) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], names=["doc_id", "print"])

    printed = materialize(spark, docs.select(F.col(key).cast("long"), F.col(text).cast("string"))
                          .mapInArrow(prints, "doc_id long, print long"), "simhash")
    distinct = printed.groupBy("print").agg(F.min("doc_id").alias("least"))
    nodes = connected_components(spark, near_fingerprints(distinct.select("print"), max_bits))
    roots = distinct.join(nodes, distinct["print"] == nodes["node"], "left") \
        .select("print", "least", F.coalesce("component", "print").alias("root"))
    names = roots.groupBy("root").agg(F.min("least").alias("component_id"))
    return printed.join(roots.join(names, "root").select("print", "component_id"), "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def simhash_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group the near-duplicates of the documents table."""
    return simhash_groups(spark, read_table(spark, sf_dir, "documents"))
