"""Hard negatives for contrastive training, by a vertical scan of vectors stored in columns.

Rows lie in blocks with one column for each dimension. For an anchor, the
dimensions are read in the order of its own magnitudes, so that the parts of the
inner product that can be large come first. The least and greatest values of the
dimensions still to come bound every row's final score; rows whose bounds rule
them out leave the candidate bitmap, and the rest end with exact scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.session import store_table

#: Dimensions that are read between two looks at the bounds.
STEP = 8

#: From lowest and highest possible scores to the rows that may still be wanted.
Wanted = Callable[[np.ndarray, np.ndarray], np.ndarray]


def scan(columns: np.ndarray, places: np.ndarray, anchor: np.ndarray, wanted: Wanted) -> tuple[np.ndarray, np.ndarray]:
    """Places and exact inner products of the rows among ``places`` that stay wanted to the end."""
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = np.array([columns.min(axis=1), columns.max(axis=1)]) * anchor
    low, high = (np.append(np.cumsum(side[order][::-1])[::-1], 0) for side in (ends.min(axis=0), ends.max(axis=0)))
    scores = np.zeros(len(places), np.int64)
    for start in range(0, len(order), STEP):
        now = order[start:start + STEP]
        scores += anchor[now] @ columns[now][:, places]
        rest = min(start + STEP, len(order))
        keep = wanted(scores + low[rest], scores + high[rest])
        places, scores = places[keep], scores[keep]
    return places, scores


def best(keep: int) -> Wanted:
    """Wanted are the ``keep`` highest scores, ties included."""

    def wanted(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return high >= np.partition(low, -keep)[-keep] if len(low) > keep else np.ones(len(low), bool)

    return wanted


def best_within(windows: list[tuple[int, int]], keep: int) -> Wanted:
    """Wanted are the ``keep`` highest scores inside each window, ties included."""

    def wanted(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        found = np.zeros(len(low), bool)
        for least, most in windows:
            inside = low[(low >= least) & (high <= most)]
            bound = np.partition(inside, -keep)[-keep] if len(inside) >= keep else least
            found |= (high >= bound) & (low <= most)
        return found

    return wanted


def first_rows(places: np.ndarray, scores: np.ndarray, ids: np.ndarray, keep: int) -> list[tuple[int, int]]:
    """The ids and scores of the ``keep`` highest scores, ties by smaller id."""
    order = np.lexsort((ids[places], -scores))[:keep]
    return list(zip(ids[places[order]].tolist(), scores[order].tolist()))


def in_columns(table: pa.Table) -> pa.Table:
    """The rows of a block as one binary column of 64-bit integers for each dimension."""
    flat = table["vector"].combine_chunks()
    columns = flat.flatten().to_numpy().reshape(len(flat), -1).T
    return pa.table({"block": table["block"][:1], "ids": [table["vec_id"].to_numpy().tobytes()],
                     "labels": [table["label"].to_numpy().astype(np.int64).tobytes()], "columns": [[c.tobytes() for c in columns]]})


def against_blocks(blocks: DataFrame, anchors: DataFrame, size: int, group: int, found: str,
                   search: Callable[[dict, np.ndarray, np.ndarray, np.ndarray], Iterator[tuple]]) -> DataFrame:
    """Run ``search`` for every anchor over every block, for groups of about ``group`` anchors at a time."""
    groups = max(1, -(-anchors.count() // group))
    names = [part.split()[0] for part in found.split(", ")]

    def run(own: pa.Table, asked: pa.Table) -> pa.Table:
        rows = []
        if len(own) and len(asked):
            ids, labels = (np.frombuffer(own[c][0].as_py(), np.int64) for c in ("ids", "labels"))
            columns = np.array([np.frombuffer(c, np.int64) for c in own["columns"][0].as_py()])
            for anchor in asked.to_pylist():
                rows += search(anchor, columns, ids, labels)
        return pa.table([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * len(names))], names)

    every_group = blocks.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    every_block = (anchors.withColumn("group", F.pmod(F.xxhash64("anchor_id"), F.lit(groups)).cast("int"))
                   .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(size - 1)))))
    return every_group.groupBy("block", "group").cogroup(every_block.groupBy("block", "group")).applyInArrow(run, found)


def mine(vectors: DataFrame, anchors: DataFrame, scale: int = 256, positives: int = 5, negatives: int = 3,
         least: int = 50, most: int = 95, block_rows: int = 8_192, anchor_group: int = 256) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the nearest rows of other labels that score less.

    ``vectors`` has ``vec_id``, ``vector`` (equally long arrays of numbers) and
    ``label``; ``anchors`` has the ``vec_id`` of some of them. Components become
    ``floor(scale * x)`` and scores are exact integer inner products; ties go
    to the smaller id. An anchor's ``positives`` are its best other rows of the
    same label. Each gets the ``negatives`` best rows of other labels that score
    from ``least`` to ``most`` percent of it. Rows without an id or a label, and
    vectors that are null, empty or hold null or non-finite numbers, take no part.
    Of rows with one id, that with the smallest vector and label counts.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & (F.size("vector") > 0))
    whole = F.transform("vector", lambda x: F.floor(x.cast("double") * scale)).alias("vector")
    one = usable.groupBy("vec_id").agg(F.min(F.struct("vector", "label")).alias("row")).select("vec_id", "row.*")
    rows = store_table(one.select("vec_id", "label", whole), "integer-vectors")
    size = max(1, -(-rows.count() // block_rows))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(size)).cast("int")
    blocks = store_table(rows.withColumn("block", block).groupBy("block").applyInArrow(
        in_columns, "block int, ids binary, labels binary, columns array<binary>"), "vector-columns")
    asked = rows.join(anchors.select("vec_id").distinct(), "vec_id").withColumnRenamed("vec_id", "anchor_id")

    def same_label(anchor, columns, ids, labels):
        places = np.flatnonzero((labels == anchor["label"]) & (ids != anchor["anchor_id"]))
        found = scan(columns, places, np.array(anchor["vector"]), best(positives))
        return [(anchor["anchor_id"], *row) for row in first_rows(*found, ids, positives)]

    def other_labels(anchor, columns, ids, labels):
        windows = [(-(-least * p["score"] // 100), most * p["score"] // 100) for p in anchor["positives"]]
        places, scores = scan(columns, np.flatnonzero(labels != anchor["label"]), np.array(anchor["vector"]),
                              best_within(windows, negatives))
        for positive, (low, high) in zip(anchor["positives"], windows):
            inside = (scores >= low) & (scores <= high)
            for row in first_rows(places[inside], scores[inside], ids, negatives):
                yield anchor["anchor_id"], positive["id"], positive["score"], *row

    near = against_blocks(blocks, asked, size, anchor_group, "anchor_id long, id long, score long", same_label)
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    near = near.withColumn("n", F.row_number().over(order)).where(F.col("n") <= positives)
    chosen = store_table(asked.join(near.groupBy("anchor_id").agg(F.collect_list(F.struct("id", "score")).alias("positives")),
                                    "anchor_id"), "anchors")
    found = against_blocks(blocks, chosen, size, anchor_group, "anchor_id long, positive_id long, positive_score long, "
                           "negative_id long, negative_score long", other_labels)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
