"""Token archive with direct access: any token of a corpus without decoding a block.

Every id is split into 8-bit chunks, lowest first. Level 0 holds one chunk per
token, level 1 one for each token whose id needs more than 8 bits, and so on. A
bitmap per level tells which chunks continue on the next one, and a rank
directory with the ones before every 512 bits leads there in one step. Frequent
small ids take one byte, and the token at position i is read from one place on
each level.

The archive is a Parquet table of blocks in ascending document order. A block
holds whole documents:

- ``shard``, ``block``: the block's place; blocks are in order by both
- ``first``, ``n_tokens``: ids before the block in its shard, and in it
- ``doc_ids``, ``doc_ends``: its documents and where each ends in the block
- ``levels``: per level the chunks, the continuation bitmap (bit i % 8 of byte
  i // 8) and the rank directory (little-endian unsigned 32-bit)
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candela.llm.bpe import tokenizer_json, word_encoder
from candela.session import new_run_dir
from candela.sources.tables import read_table

END_ID = 0
# A block is closed at the first document end after so many tokens.
BLOCK_TOKENS = 1 << 18
_RANK_BITS = 512

_LEVEL = "struct<chunks:binary,more:binary,ranks:binary>"
ARCHIVE_SCHEMA = (f"shard int, block int, first long, n_tokens long, doc_ids array<long>, "
                  f"doc_ends array<long>, levels array<{_LEVEL}>")


def pack_ids(ids: np.ndarray) -> list[dict[str, bytes]]:
    """Split ids into chunk levels with continuation bitmaps and rank directories."""
    levels, rest = [], ids.astype("<u4")
    while len(rest) or not levels:
        more = rest > 0xFF
        padded = np.zeros(-(-len(more) // _RANK_BITS) * _RANK_BITS, bool)
        padded[:len(more)] = more
        ones = padded.reshape(-1, _RANK_BITS).sum(axis=1)
        levels.append({"chunks": (rest & 0xFF).astype("u1").tobytes(),
                       "more": np.packbits(more, bitorder="little").tobytes(),
                       "ranks": (np.cumsum(ones) - ones).astype("<u4").tobytes()})
        rest = rest[more] >> 8
    return levels


def token_at(levels: Sequence[dict[str, bytes]], i: int) -> int:
    """The id at position i of a block, from one chunk per level."""
    value = 0
    for depth, level in enumerate(levels):
        value |= level["chunks"][i] << (8 * depth)
        if not level["more"][i >> 3] >> (i & 7) & 1:
            break
        start = i // _RANK_BITS * _RANK_BITS
        before = int.from_bytes(level["more"][start >> 3:(i >> 3) + 1], "little") & ((1 << (i - start)) - 1)
        i = int.from_bytes(level["ranks"][start // _RANK_BITS * 4:][:4], "little") + before.bit_count()
    return value


def unpack_ids(levels: Sequence[dict[str, bytes]]) -> np.ndarray:
    """All ids of a block."""
    ids = np.zeros(0, "<u4")
    for level in reversed(levels):
        chunks = np.frombuffer(level["chunks"], "u1").astype("<u4")
        more = np.unpackbits(np.frombuffer(level["more"], "u1"), count=len(chunks), bitorder="little")
        chunks[more.astype(bool)] |= ids << np.uint32(8)
        ids = chunks
    return ids


def write_token_archive(docs: DataFrame, path: str, definition: str, key: str = "doc_id",
                        text: str = "text", end_id: int = END_ID) -> None:
    """Encode every whole text, end each with `end_id` and write the archive at `path`.

    Documents are range-partitioned and sorted by key, then by a hash of the
    text, so one repeated key may span partitions. Null texts count as empty and
    null keys come first. An empty table gives an archive without blocks.
    """
    end = np.array([end_id], "<u4").tobytes()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, number = word_encoder(definition), TaskContext.get().partitionId(), 0
        ids, names, ends, size, first = [], [], [], 0, 0

        def block() -> pa.RecordBatch:
            row = {"shard": shard, "block": number, "first": first, "n_tokens": size, "doc_ids": names,
                   "doc_ends": ends, "levels": pack_ids(np.frombuffer(b"".join(ids), "<u4"))}
            return pa.RecordBatch.from_pylist([row], schema=arrow)

        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part, texts = (c.slice(low, 500).to_pylist() for c in batch.columns)
                for name, found in zip(part, encoder.encode(texts)):
                    ids.append(found + end)
                    size += len(ids[-1]) // 4
                    names.append(name)
                    ends.append(size)
                    if size >= BLOCK_TOKENS:
                        yield block()
                        first, number = first + size, number + 1
                        ids, names, ends, size = [], [], [], 0
        if names:
            yield block()

    level = pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())])
    arrow = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("first", pa.int64()), ("n_tokens", pa.int64()),
                       ("doc_ids", pa.list_(pa.int64())), ("doc_ends", pa.list_(pa.int64())),
                       ("levels", pa.list_(level))])
    content = F.col(text).cast("string")
    (docs.select(F.col(key).cast("long").alias("name"), content.alias("content"))
     .repartitionByRange("name", F.xxhash64("content")).sortWithinPartitions("name", F.xxhash64("content"))
     .mapInArrow(blocks, ARCHIVE_SCHEMA).write.parquet(path))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of an archive: doc_id, start, n_tokens, ids (little-endian 32-bit).

    `start` counts the ids of all documents before it in the whole archive.
    Only the token count of each shard is gathered to place the shards.
    """
    archive = spark.read.parquet(path)
    before = F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    # One row per writing task, so it is small at any size of the corpus.
    shards = archive.groupBy("shard").agg(F.sum("n_tokens").alias("n")).select(
        "shard", F.coalesce(before, F.lit(0)).alias("shard_start"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids, ends = unpack_ids(row["levels"]), row["doc_ends"]
                starts = [0, *ends[:-1]]
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array([row["first"] + a for a in starts], pa.int64()),
                    pa.array([b - a for a, b in zip(starts, ends)], pa.int64()),
                    pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
                ], names=["doc_id", "start", "n_tokens", "ids"])

    return archive.join(F.broadcast(shards), "shard") \
        .select((F.col("shard_start") + F.col("first")).alias("first"), "doc_ids", "doc_ends", "levels") \
        .mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")


def archive_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the documents table as a token archive and check it in: place, length and crc32 per document."""
    path = f"{new_run_dir(spark, 'token_archive')}/archive"
    write_token_archive(read_table(spark, sf_dir, "documents"), path, tokenizer_json())
    return read_documents(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
