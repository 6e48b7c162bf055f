"""Best-fit packing of tokenized documents into sequences of fixed length.

Documents stay distributed all the time. Pieces of one length are
interchangeable, so a sweep works on length classes: how many pieces have each
length, and how many open sequences have each gap. From the longest class down,
every piece takes the smallest gap that holds it (the successor of its length
among the gaps), ranks decide which piece gets which sequence, and the gaps
change before the next class. The plan of all sweeps has at most a few thousand
rows for any number of documents. Joining it to the ranked pieces places them.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candela.llm.bpe import tokenizer_json, word_encoder
from candela.session import materialize
from candela.sources.tables import read_table

SEQUENCE_TOKENS = 1024
END_ID = 2
# Ranks within a length are counted in parts: so many, and one more for every so many pieces of that length.
_PARTS, _PART_PIECES = 64, 4096


def plan_sweeps(lengths: Mapping[int, int], size: int) -> list[tuple[int, int, int, int, int, int]]:
    """Place length classes by best fit, longest first.

    `lengths` maps a length (1 to `size`) to its number of pieces. Each row
    (length, first_rank, ranks, first_sequence, per_sequence, offset) says that the
    pieces of that length with these ranks go to consecutive sequences, so many
    to each, from that offset on.
    """
    plan, sequences = [], 0
    gaps: list[int] = []  # ascending, with the open sequences of each gap as (first, count) runs
    runs: dict[int, list[tuple[int, int]]] = {}

    def leave(gap: int, first: int, count: int) -> None:
        if gap and count:
            if gap not in runs:
                runs[gap] = []
                insort(gaps, gap)
            runs[gap].append((first, count))

    for length in sorted(lengths, reverse=True):
        rank, left = 0, lengths[length]
        while left:
            at = bisect_left(gaps, length)
            if at < len(gaps):
                gap = gaps[at]
                first, count = runs[gap].pop()
                if not runs[gap]:
                    del runs[gap], gaps[at]
            else:
                gap, first, count = size, sequences, -(-left // (size // length))
                sequences += count
            # After one piece its sequence has the smallest gap, so it is filled before the next one.
            each = gap // length
            full, rest = min(count, left // each), 0
            if full:
                plan.append((length, rank, full * each, first, each, size - gap))
                leave(gap - each * length, first, full)
            if full < count and left > full * each:
                rest = left - full * each
                plan.append((length, rank + full * each, rest, first + full, rest, size - gap))
                leave(gap - rest * length, first + full, 1)
            used = full + bool(rest)
            leave(gap, first + used, count - used)
            rank, left = rank + full * each + rest, left - full * each - rest
    return plan


def token_pieces(docs: DataFrame, definition: str, key: str = "doc_id", text: str = "text",
                 size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Pieces of at most `size` ids: doc_id, piece, start, length, ids (little-endian 32-bit).

    A document is its whole text and `end_id`. Only longer documents are cut, into
    full pieces behind a first one with what is left over.
    """
    end = end_id.to_bytes(4, "little")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition)
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                rows, (names, texts) = [], (c.slice(low, 500).to_pylist() for c in batch.columns)
                for name, ids in zip(names, encoder.encode(texts)):
                    ids += end
                    n = len(ids) // 4
                    cuts = [0, *range(n % size or size, n + 1, size)]
                    rows += [(name, i, a, b - a, ids[4 * a:4 * b]) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), arrow)], schema=arrow)

    arrow = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                       ("length", pa.int64()), ("ids", pa.binary())])
    return docs.select(F.col(key).cast("long"), F.col(text).cast("string")) \
        .mapInArrow(pieces, "doc_id long, piece int, start long, length long, ids binary")


def place_pieces(spark: SparkSession, pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add sequence_id and offset to rows with doc_id, piece and a length of 1 to `size`.

    `pieces` is read several times, so pass a stored table. Ties and repeated rows are placed like any others.
    """
    totals = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    parts = spark.createDataFrame([(length, _PARTS + n // _PART_PIECES) for length, n in totals.items()],
                                  "length long, _parts long")
    ranked = pieces.join(F.broadcast(parts), "length") \
        .withColumn("_part", F.pmod(F.xxhash64("doc_id", "piece"), F.col("_parts")))
    counts = ranked.groupBy("length", "_part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("length", "_part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_first"))
    plan = spark.createDataFrame(
        plan_sweeps(totals, size),
        "_length long, _from long, _ranks long, _sequence long, _each long, _offset long")
    place = F.row_number().over(Window.partitionBy("length", "_part").orderBy("doc_id", "piece")) - 1
    rank = F.col("_rank") - F.col("_from")
    return (ranked.withColumn("_place", place).join(firsts, ["length", "_part"])
            .withColumn("_rank", F.col("_first") + F.col("_place"))
            .join(F.broadcast(plan), (F.col("length") == F.col("_length")) & (rank >= 0) & (rank < F.col("_ranks")))
            .select(*pieces.columns,
                    (F.col("_sequence") + F.floor(rank / F.col("_each"))).alias("sequence_id"),
                    (F.col("_offset") + rank % F.col("_each") * F.col("length")).alias("offset")))


def pack_documents(spark: SparkSession, docs: DataFrame, definition: str, key: str = "doc_id",
                   text: str = "text", size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Pack whole documents; one row per piece with its ids (little-endian 32-bit) and its place.

    Null texts count as empty: a document of the end id alone. An empty table gives no rows.
    """
    pieces = token_pieces(docs, definition, key, text, size, end_id)
    return place_pieces(spark, materialize(spark, pieces, "packing", compression="zstd"), size)


def pack_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack the documents table into sequences of 1024 tokens: the place of each piece and the crc32 of its ids."""
    return pack_documents(spark, read_table(spark, sf_dir, "documents"), tokenizer_json()) \
        .select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
