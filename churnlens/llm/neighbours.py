"""Nearest vectors by inner product: NN-descent graphs and greedy graph search.

Equal vectors become one point. Points are dealt evenly into shards of bounded
size, and each shard gets a graph of near points: starting from arbitrary
neighbours, every pass joins the neighbours of each point's neighbours and
keeps the nearest, until few change. A query walks greedily through the graph
of every shard, and the best finds of all shards are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.session import store_table

#: Queries that walk through a shard at once.
WALKERS = 256


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector is neither null, empty nor zero and has only finite numbers."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def as_points(vectors: DataFrame, members: int, shard_points: int) -> DataFrame:
    """One row for each distinct vector: ``shard``, ``place`` in it, ``vector``, and its smallest ``ids``.

    More than ``members`` equal vectors cannot all be among a query's results,
    so ``ids`` holds no more.
    """
    order = Window.partitionBy("vector").orderBy("vec_id")
    least = vectors.distinct().withColumn("n", F.row_number().over(order)).where(F.col("n") <= members)
    points = store_table(least.groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")), "points")
    shards = max(1, -(-points.count() // shard_points))
    shard = F.pmod(F.xxhash64(F.col("ids")[0]), F.lit(shards)).cast("int")
    place = F.row_number().over(Window.partitionBy("shard").orderBy(F.col("ids")[0])) - 1
    return store_table(points.withColumn("shard", shard).withColumn("place", place), "placed-points")


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as rows."""
    flat = column.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def level(vectors: np.ndarray) -> np.ndarray:
    """Add a dimension that makes all vectors equally long, so that near ones have large inner products."""
    norms = (vectors.astype(np.float64) ** 2).sum(axis=1)
    return np.hstack([vectors, np.sqrt(norms.max() - norms)[:, None]]).astype(np.float32)


def nearest_of(near: pa.Table, points: pa.Table, keep: int) -> pa.Table:
    """Each point's ``keep`` nearest among the points that ``near`` lists for it."""
    points = points.sort_by("place")
    vectors = level(matrix(points["vector"]))
    lists = near["around"].combine_chunks()
    listed = np.zeros((len(vectors), len(vectors)), bool)
    listed[np.repeat(near["place"].to_numpy(), np.diff(lists.offsets.to_numpy())), lists.flatten().to_numpy()] = True
    np.fill_diagonal(listed, False)
    found = []
    for start in range(0, len(vectors), WALKERS):
        a, b = np.nonzero(listed[start:start + WALKERS])
        likeness = np.einsum("ij,ij->i", vectors[a + start], vectors[b])
        order = np.lexsort((b, -likeness, a))
        a, b = a[order], b[order]
        rank = np.arange(len(a)) - np.searchsorted(a, a)
        a, b = a[rank < keep], b[rank < keep]
        found += np.split(b.astype(np.int32), np.searchsorted(a, np.arange(1, min(WALKERS, len(vectors) - start))))
    return pa.table({"shard": points["shard"], "place": points["place"], "near": pa.array(found, pa.list_(pa.int32()))})


def neighbour_graph(points: DataFrame, keep: int = 16, most_passes: int = 8, settled: float = 0.02) -> DataFrame:
    """``shard``, ``place`` and ``near``: the places of about the ``keep`` nearest points in the same shard.

    Passes end when at most a share ``settled`` of the links is new. A point
    that many others link to passes on ``4 * keep`` of its links, chosen by a
    hash that changes with the pass.
    """
    key = ["shard", "place"]
    vectors = points.select(*key, "vector")
    size = F.count("*").over(Window.partitionBy("shard"))
    graph = store_table(points.select(*key, size.alias("size")).select(*key, F.transform(
        F.sequence(F.lit(1), F.lit(keep)), lambda i: F.pmod(F.xxhash64("place", i), F.col("size")).cast("int")).alias("near")), "graph")
    for number in range(most_passes):
        links = graph.select(*key, F.explode("near").alias("other"))
        links = links.unionByName(links.select("shard", F.col("other").alias("place"), F.col("place").alias("other"))).distinct()
        some = F.array_sort(F.collect_list(F.struct(F.xxhash64("place", "other", F.lit(number)).alias("order"), "other")))
        around = store_table(links.groupBy(*key).agg(F.slice(some, 1, 4 * keep)["other"].alias("around")), "around")
        second = (around.select(*key, F.explode("around").alias("via"))
                  .join(around.withColumnRenamed("place", "via"), ["shard", "via"]).select(*key, "around"))
        listed = second.unionByName(around).unionByName(graph.select(*key, F.col("near").alias("around")))
        better = store_table(listed.groupBy("shard").cogroup(vectors.groupBy("shard")).applyInArrow(
            lambda near, own: nearest_of(near, own, keep), "shard int, place int, near array<int>"), "graph")
        new, all_links = better.join(graph.withColumnRenamed("near", "old"), key).agg(
            F.sum(F.size(F.array_except("near", "old"))), F.sum(F.size("near"))).first()
        graph = better
        if (new or 0) <= settled * (all_links or 0):
            break
    return graph


def walk(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, width: int, steps: int = 8) -> np.ndarray:
    """The places of the ``width`` best points that each query finds from a few entry points.

    Every step opens the best ``steps`` points not opened yet and looks at
    their links, until the ``width`` best points seen are all open.
    """
    rows = np.arange(len(queries))[:, None]
    seen = np.full((len(queries), len(vectors)), -np.inf, np.float32)
    opened = np.zeros(seen.shape, bool)
    entries = np.linspace(0, len(vectors) - 1, 16).astype(int)
    seen[:, entries] = queries @ vectors[entries].T
    width, steps = min(width, len(vectors)), min(steps, len(vectors))
    while True:
        best = np.argpartition(-seen, width - 1, axis=1)[:, :width]
        value = np.where(opened[rows, best], -np.inf, seen[rows, best])
        first = np.argpartition(-value, min(steps, width) - 1, axis=1)[:, :steps]
        going = np.take_along_axis(value, first, 1) > -np.inf
        if not going.any():
            return best
        first = np.take_along_axis(best, first, 1)
        opened[rows, first] |= going
        active = going.any(axis=1)
        next_ones = links[first[active]].reshape(active.sum(), -1)
        seen[rows[active], next_ones] = np.einsum("qd,qkd->qk", queries[active], vectors[next_ones])


def both_ways(near: pa.ChunkedArray, most: int) -> np.ndarray:
    """Links of each point in both directions, at most ``most``, filled up with the point itself."""
    lists = near.combine_chunks()
    a, b = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy())), lists.flatten().to_numpy()
    pairs = np.unique(np.vstack([np.r_[a, b], np.r_[b, a]]), axis=1)
    own = np.isin(pairs[0] * len(lists) + pairs[1], a * len(lists) + b)
    order = np.lexsort((~own, pairs[0]))
    start, end = pairs[0][order], pairs[1][order]
    rank = np.arange(len(start)) - np.searchsorted(start, start)
    links = np.repeat(np.arange(len(lists))[:, None], most, axis=1)
    links[start[rank < most], rank[rank < most]] = end[rank < most]
    return links


def nearest(vectors: DataFrame, queries: DataFrame, keep: int = 20, width: int = 100, shard_points: int = 4_000,
            block_queries: int = 20_000) -> DataFrame:
    """The ``keep`` vectors with the largest inner product for each query, its own row left out.

    ``vectors`` and ``queries`` have ``vec_id`` and ``vector`` (equally long
    arrays of numbers); unusable rows of either take no part. Returns
    ``query_id``, ``rank`` (from 1, ties to the smaller id), ``vec_id`` and
    ``score`` in double precision. ``width`` trades time for recall.
    """
    points = as_points(usable(vectors.select("vec_id", "vector")), keep + 1, shard_points)
    index = points.join(neighbour_graph(points), ["shard", "place"])
    asked = usable(queries.select("vec_id", "vector")).distinct()
    shards, blocks = (points.agg(F.max("shard")).first()[0] or 0) + 1, -(-asked.count() // block_queries) or 1

    def search(index: pa.Table, asked: pa.Table) -> pa.Table:
        found = {"query_id": [], "vec_id": [], "score": []}
        if len(index) and len(asked):
            index = index.sort_by("place")
            own, wanted, ids = matrix(index["vector"]), matrix(asked["vector"]), index["ids"].to_pylist()
            links, fast = both_ways(index["near"], 48), own.astype(np.float32)
            exact, names = own.astype(np.float64), asked["vec_id"].to_pylist()
            for start in range(0, len(wanted), WALKERS):
                part = wanted[start:start + WALKERS]
                best = walk(fast, links, part.astype(np.float32), max(width, keep + 1))
                scores = np.einsum("qd,qkd->qk", part.astype(np.float64), exact[best])
                for name, places, values in zip(names[start:], best.tolist(), scores.tolist()):
                    hits = sorted((-s, i) for s, p in zip(values, places) for i in ids[p] if i != name)[:keep]
                    found["query_id"] += [name] * len(hits)
                    found["vec_id"] += [i for _, i in hits]
                    found["score"] += [-s for s, _ in hits]
        return pa.table(found, pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))

    every_block = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    every_shard = (asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
                   .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))))
    finds = every_block.groupBy("shard", "block").cogroup(every_shard.groupBy("shard", "block")).applyInArrow(
        search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return finds.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep).select(
        "query_id", "rank", "vec_id", "score")
