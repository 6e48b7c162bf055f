"""Search of stated queries in every shard of a table of vectors, one shard in memory at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A shard holds about so many vectors once there are more shards than task slots.
SHARD_VECTORS = 50_000

# From ids and vectors (one per row) of queries to results.
Search = Callable[[np.ndarray, np.ndarray], pa.RecordBatch]
# From ids, row counts and vectors of a shard to the search in it.
Index = Callable[[np.ndarray, np.ndarray, np.ndarray], Search]


def _rows(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(ids, row counts, matrix) per vector length; nearly always there is one."""
    lengths = batch.column("vector").value_lengths().to_numpy()
    for length in np.unique(lengths):
        part = batch.filter(pa.array(lengths == length))
        yield (part.column("id").to_numpy(), part.column("rows").to_numpy(),
               part.column("vector").flatten().to_numpy().reshape(part.num_rows, int(length)))


def search_shards(members: DataFrame, queries: DataFrame, index: Index, schema: str) -> DataFrame:
    """Search every query in every shard of `members`; both have a long id and a vector without nulls.

    `rows` of a member is a number its index may want, such as how many rows share the vector.
    Members are spread by a hash of their id. The queries go to each shard, where they follow its
    members, so a task keeps the index of one shard and a batch of queries. Only vectors of equal
    length meet. `members` is read twice.
    """
    slots = members.sparkSession.sparkContext.defaultParallelism
    shards = max(slots, -(-members.count() // SHARD_VECTORS))
    own = members.select(F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), F.lit(0).alias("role"), "id",
                         F.col("rows").cast("long").alias("rows"), "vector")
    asked = queries.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(1).alias("role"),
                           "id", F.lit(0).cast("long").alias("rows"), "vector")

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, found = None, [], {}
        for batch in batches:
            place = np.stack([batch.column("shard").to_numpy(), batch.column("role").to_numpy()])
            cuts = [0, *(np.flatnonzero((place[:, 1:] != place[:, :-1]).any(axis=0)) + 1), batch.num_rows]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                if place[0, a] != shard:
                    shard, held, found = place[0, a], [], {}
                if not place[1, a]:
                    held += _rows(batch.slice(a, b - a))
                    continue
                if held:
                    for length in {part[-1].shape[1] for part in held}:
                        parts = [part for part in held if part[-1].shape[1] == length]
                        found[length] = index(*map(np.concatenate, zip(*parts)))
                    held = []
                for ids, _, vectors in _rows(batch.slice(a, b - a)):
                    if vectors.shape[1] in found:
                        yield found[vectors.shape[1]](ids, vectors)

    return own.union(asked).repartitionByRange(shards, "shard").sortWithinPartitions("shard", "role") \
        .mapInArrow(searched, schema)
