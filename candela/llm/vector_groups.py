"""Near-duplicate embeddings: links of high cosine and the groups they form.

Each shard of the vectors gets a hierarchical navigable small-world graph. Every vector is
searched in every shard with a beam of candidates. Audits compare some of the searches with
exact ones and widen the beam until nothing worth mentioning is missed. A search whose beam
holds links only is widened to the whole shard, so large groups are complete. Audits leave such
searches out, weigh all others alike and go on until they have seen enough with links, so a large group
can't hide what small ones lose. Where links are rare, that means an exact search for most vectors.
What the graph finds is verified in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm.components import connected_components
from candela.llm.shards import Search, search_shards
from candela.session import materialize
from candela.sources.tables import read_table

MIN_COSINE = 0.9
NEIGHBOURS = 16
BEAM = 16
RECALL = 0.99
# Of each batch, so many searches with links are repeated exactly, and all if it has fewer.
AUDITED = 64
# A beam of more than this part of a shard costs as much as looking at all of it.
WIDEST = 1 / 64


class SmallWorld:
    """A hierarchical navigable small-world graph over unit vectors, searched for many queries at once."""

    def __init__(self, vectors: np.ndarray, neighbours: int = NEIGHBOURS, seed: int = 5):
        self.vectors = vectors.astype(np.float32)
        order = np.random.default_rng(seed).permutation(len(vectors))
        # Each layer is a random part of the one below; the top one is small enough to be scored whole.
        self.layers: list[tuple[np.ndarray, np.ndarray]] = []  # nodes of a layer, neighbours by node
        self.top = order[:64]
        sizes = [len(order)]
        while sizes[-1] > 64 * neighbours:
            sizes.append(sizes[-1] // neighbours)
        for size in reversed(sizes):
            self._add_layer(order[:size], neighbours)

    def _add_layer(self, nodes: np.ndarray, width: int) -> None:
        links = np.full((len(self.vectors), width), -1, np.int32)
        self.layers.append((nodes, links))
        done = 0
        while done < len(nodes):
            new = nodes[done:done + min(max(done, 256), 2048)]
            own = self.vectors[new] @ self.vectors[new].T
            np.fill_diagonal(own, -np.inf)
            near = np.argsort(-own, axis=1)[:, :width]
            found, scores = new[near], np.take_along_axis(own, near, 1)
            if done:
                ids, sims = self.search(self.vectors[new], 2 * width)
                found, scores = np.hstack([ids, found]), np.hstack([sims, scores])
            links[new] = self._choose(found, scores, width)
            self._link_back(new, links, width)
            done += len(new)

    def _choose(self, found: np.ndarray, scores: np.ndarray, width: int) -> np.ndarray:
        """Half of the links lead in different directions, the rest to the nearest nodes."""
        order = np.argsort(-scores, axis=1)
        found, scores = np.take_along_axis(found, order, 1), np.take_along_axis(scores, order, 1)
        valid = np.isfinite(scores) & (found >= 0)
        between = np.einsum("qad,qbd->qab", self.vectors[found], self.vectors[found])
        kept = np.zeros_like(valid)
        for i in range(found.shape[1]):
            # A candidate leads elsewhere if it is nearer to the node than to all kept ones.
            hidden = (kept & (between[:, i] > scores[:, i:i + 1])).any(axis=1)
            kept[:, i] = valid[:, i] & ~hidden & (kept.sum(axis=1) < width // 2)
        rank = np.argsort(np.where(kept, 0, np.where(valid, 1, 2)), axis=1, kind="stable")[:, :width]
        chosen = np.where(np.take_along_axis(valid, rank, 1), np.take_along_axis(found, rank, 1), -1)
        return np.pad(chosen, ((0, 0), (0, width - chosen.shape[1])), constant_values=-1)

    def _link_back(self, new: np.ndarray, links: np.ndarray, width: int) -> None:
        source, target = np.repeat(new, width), links[new].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        nodes, first, count = np.unique(target[order], return_index=True, return_counts=True)
        place = np.arange(len(order)) - np.repeat(first, count)
        back = np.full((len(nodes), 2 * width), -1, np.int64)
        fits = place < 2 * width
        back[np.repeat(np.arange(len(nodes)), count)[fits], place[fits]] = source[order][fits]
        found = np.hstack([links[nodes], back])
        scores = np.einsum("qad,qd->qa", self.vectors[found], self.vectors[nodes])
        scores[(found < 0)] = -np.inf
        ordered = np.sort(found, axis=1)
        if (ordered[:, 1:] == ordered[:, :-1]).any():
            order = np.argsort(found, axis=1, kind="stable")
            again = np.take_along_axis(found, order, 1)
            twice = np.zeros_like(again, bool)
            twice[:, 1:] = again[:, 1:] == again[:, :-1]
            np.put_along_axis(scores, order, np.where(twice, -np.inf, np.take_along_axis(scores, order, 1)), 1)
        links[nodes] = self._choose(found, scores, width)

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of about the `beam` nearest nodes of each query; unused places have score -inf."""
        queries = queries.astype(np.float32)
        sims = queries @ self.vectors[self.top].T
        near = np.argsort(-sims, axis=1)[:, :4]
        ids, sims = self.top[near], np.take_along_axis(sims, near, 1)
        for depth, (_, links) in enumerate(self.layers):
            ids, sims = self._search_layer(queries, ids, sims, links, beam if depth == len(self.layers) - 1 else 4)
        return ids, sims

    def _search_layer(self, queries: np.ndarray, ids: np.ndarray, sims: np.ndarray, links: np.ndarray,
                      beam: int) -> tuple[np.ndarray, np.ndarray]:
        pad = ((0, 0), (0, max(0, beam - ids.shape[1])))
        ids, sims = np.pad(ids, pad, constant_values=-1), np.pad(sims, pad, constant_values=-np.inf)
        open_ = np.isfinite(sims)
        live = np.arange(len(queries))
        while len(live):
            best = np.where(open_[live], sims[live], -np.inf).argmax(axis=1)
            more = open_[live, best]
            live, best = live[more], best[more]
            if not len(live):
                break
            open_[live, best] = False
            new = links[ids[live, best]]
            scores = np.einsum("qmd,qd->qm", self.vectors[new], queries[live])
            seen = (new < 0) | (new[:, :, None] == ids[live][:, None, :]).any(axis=2)
            scores[seen] = -np.inf
            both = np.hstack([sims[live], scores])
            top = np.argpartition(-both, beam - 1, axis=1)[:, :beam]
            sims[live] = np.take_along_axis(both, top, 1)
            ids[live] = np.take_along_axis(np.hstack([ids[live], new]), top, 1)
            open_[live] = np.take_along_axis(np.hstack([open_[live], np.isfinite(scores)]), top, 1)
        return ids, sims


def _linked(ids: np.ndarray, rows_of: np.ndarray, vectors: np.ndarray, least: float) -> Search:
    """Index of one shard; results have (id, other, links) rows that count and connect the links of each query."""
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    graph, beam = SmallWorld(unit), BEAM
    audits = np.random.default_rng(7)
    group = np.arange(len(ids))  # members already connected by earlier queries share a number

    def exact(queries: np.ndarray) -> list[np.ndarray]:
        """All members that may be linked; double precision decides later."""
        step, queries = max(1, 8_000_000 // len(unit)), queries.astype(np.float32)
        return [np.flatnonzero(s > least - 1e-4) for low in range(0, len(queries), step)
                for s in queries[low:low + step] @ graph.vectors.T]

    def hits(asked: np.ndarray, queries: np.ndarray) -> list[np.ndarray]:
        nonlocal beam
        while beam <= len(unit) * WIDEST:
            found, sims = graph.search(queries, beam)
            near = sims > least - 1e-4
            result = [f[n] for f, n in zip(found, near)]
            full = near.all(axis=1)
            for i, r in zip(np.flatnonzero(full), exact(queries[full])):
                result[i] = r
            rest, shares = audits.permutation(np.flatnonzero(~full)), []
            while len(rest) and len(shares) < AUDITED:
                part, rest = rest[:4 * AUDITED], rest[4 * AUDITED:]
                for i, truth in zip(part, exact(queries[part])):
                    others = truth[ids[truth] != asked[i]]
                    if len(others):
                        shares.append(np.isin(others, result[i]).mean())
                    result[i] = truth
            if not len(rest) or np.mean(shares) >= RECALL:
                return result
            beam *= 2
        return exact(queries)

    def query(asked: np.ndarray, queries: np.ndarray) -> pa.RecordBatch:
        rows, queries = [], queries / np.linalg.norm(queries, axis=1)[:, None]
        for low in range(0, len(asked), 2000):
            part = queries[low:low + 2000]
            for q, v, found in zip(asked[low:low + 2000], part, hits(asked[low:low + 2000], part)):
                found = found[(ids[found] != q) & (unit[found] @ v >= least)]
                if not len(found):
                    continue
                groups, first = np.unique(group[found], return_index=True)
                # One link per group of members connects the query to all of them.
                rows += [(q, ids[found[i]], 0 if k else rows_of[found].sum()) for k, i in enumerate(first)]
                if len(groups) > 1:
                    group[np.isin(group, groups)] = groups[0]
        return pa.RecordBatch.from_arrays([pa.array([int(r[i]) for r in rows], pa.int64()) for i in range(3)],
                                          names=["id", "other", "links"])

    return query


def group_vectors(spark: SparkSession, vectors: DataFrame, key: str = "vec_id", vector: str = "embedding",
                  min_cosine: float = MIN_COSINE) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row.

    n_links counts the other rows with a cosine of at least `min_cosine`, component_id is the smallest
    key reachable over links. Vectors that are null, empty or zero, or hold null or non-finite components,
    link with nothing, and vectors only with those of equal length. Equal vectors are searched once. Rows
    may repeat a key or lack one; a null key names no component unless all of its keys are null.
    """
    value = F.col(vector).cast("array<double>")
    fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) \
        & F.exists("vector", lambda x: x != 0)
    rows = vectors.select(F.col(key).cast("long").alias("vec_id"), value.alias("vector")) \
        .withColumn("vector", F.when(fine, F.col("vector")))
    usable = rows.where("vector is not null")
    distinct = materialize(spark, usable.groupBy("vector").agg(F.count("*").alias("rows"), F.min("vec_id").alias("least"))
                           .withColumn("id", F.monotonically_increasing_id()), "vector_groups")
    found = materialize(spark, search_shards(
        distinct.select("id", "rows", "vector"), distinct.select("id", "vector"),
        lambda ids, rows_of, members: _linked(ids, rows_of, members, min_cosine),
        "id long, other long, links long"), "vector_groups")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    nodes = connected_components(spark, found.select("id", "other")).withColumnRenamed("node", "id")
    groups = distinct.join(counts, "id", "left").join(nodes, "id", "left").select(
        "vector", "least", F.coalesce("component", "id").alias("root"),
        (F.coalesce("links", F.lit(0)) + F.col("rows") - 1).alias("n_links"))
    names = groups.groupBy("root").agg(F.min("least").alias("component_id"))
    linked = groups.join(names, "root").select("vector", "n_links", "component_id")
    return rows.join(linked, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")) \
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))


def group_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group the near-duplicates of the embeddings table."""
    return group_vectors(spark, read_table(spark, sf_dir, "embeddings"))
