"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

Distinct fingerprints are dealt into groups that agree in a third of their
bits, and into smaller ones while a group is large. Two fingerprints that
differ in two bits or fewer agree in at least one third of any bits, so each
link lies inside some group. A group is sorted by Gray rank, which puts
fingerprints with few differences side by side; runs of neighbours become
nodes that hold the bits all of them share, runs of nodes become upper nodes,
and a search from the top drops every pair of nodes whose shared bits already
differ too often.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from churnlens.llm.components import components
from churnlens.llm.text import per_text, spaced_words
from churnlens.session import store_table

#: Nodes below a node of the index.
FAN = 8
#: Pairs of nodes that a search opens at once.
OPENED = 50_000
SEED = 42


def fingerprint_of(words: list[bytes], shingle: int) -> int:
    """64 bits, each set if it is set in over half of the shingles' XXH64 hashes; 0 without words."""
    if not words:
        return 0
    line, ends = b" ".join(words), list(accumulate(map(len, words), lambda end, n: end + n + 1))
    starts = [0, *(end + 1 for end in ends)]
    spans = zip(starts, ends[shingle - 1:]) if len(words) > shingle else [(0, len(line))]
    hashes = np.array([xxhash.xxh64_intdigest(line[i:j], SEED) for i, j in spans], ">u8")
    held = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 100_000):
        held += np.unpackbits(hashes[i:i + 100_000].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * held > len(hashes)).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """SimHash of each whole text's shingles of ``shingle`` words, as a signed long; 0 for null and empty texts."""

    def make():
        return lambda text: (fingerprint_of(spaced_words(text), shingle),)

    return per_text(make, StructType([StructField("value", LongType())]), text)["value"]


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each code in the order in which neighbours differ by one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while not np.array_equal(up := parent[nodes], nodes):
        nodes = up
    return nodes


def unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of each a and b; a set's root is its smallest member."""
    while True:
        a, b = roots(parent, a), roots(parent, b)
        apart = a != b
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))


def linked_sets(codes: np.ndarray, groups: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """The codes in index order, and for each the place of the first code linked to it, directly or not.

    Only codes of the same group are compared.
    """
    order = np.lexsort((gray_rank(codes), groups))
    codes, groups = codes[order], groups[order]
    levels = [(codes, codes, groups, None)]  # the bits that all below have, those that any has, group, first node below
    while len(levels[-1][2]) != len(np.unique(levels[-1][2])):
        every, some, of, _ = levels[-1]
        new = np.flatnonzero(np.r_[True, of[1:] != of[:-1]])
        place = np.arange(len(of)) - np.repeat(new, np.diff(np.r_[new, len(of)]))
        first = np.flatnonzero(place % FAN == 0)
        levels.append((np.bitwise_and.reduceat(every, first), np.bitwise_or.reduceat(some, first), of[first],
                       np.r_[first, len(of)]))
    parent = np.arange(len(codes))
    top = np.arange(len(levels[-1][2]))
    waiting = [(len(levels) - 1, top, top)]
    while waiting:
        level, a, b = waiting.pop()
        if level == 0:
            unite(parent, a, b)
            continue
        if len(a) > OPENED:
            waiting.append((level, a[OPENED:], b[OPENED:]))
            a, b = a[:OPENED], b[:OPENED]
        below, (every, some, _, _) = levels[level][3], levels[level - 1]
        steps = np.arange(FAN)
        x, y = np.broadcast_arrays((below[a][:, None] + steps)[:, :, None], (below[b][:, None] + steps)[:, None, :])
        real = (x < below[a + 1][:, None, None]) & (y < below[b + 1][:, None, None]) & (x <= y)
        x, y = x[real], y[real]
        shared = ~(every[x] ^ some[x]) & ~(every[y] ^ some[y])
        near = np.bitwise_count((every[x] ^ every[y]) & shared) <= distance
        if level == 1:
            near &= x != y
        waiting.append((level - 1, x[near], y[near]))
    return codes, roots(parent, np.arange(len(codes)))


def split_bits(fixed: int) -> list[int]:
    """Three masks that each add a third of the bits missing in ``fixed``."""
    free = [1 << i for i in range(64) if not fixed >> i & 1]
    return [fixed | sum(free[i * len(free) // 3:(i + 1) * len(free) // 3]) for i in range(3)]


def signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def deal(codes: DataFrame, most: int) -> DataFrame:
    """``code``, ``mask`` and ``part`` (the code's bits under the mask), with at most about ``most`` codes a part.

    Each pass splits the parts that are still too large three ways. With
    distinct codes a part halves its free bits' count often enough to end
    after four passes at 13 free bits, which 8,192 codes can fill.
    """
    masks, done = [0], []
    open_parts = codes.select("code", F.lit(0).cast("long").alias("mask"), F.lit(0).cast("long").alias("part"))
    while masks:
        sizes = open_parts.groupBy("mask", "part").count()
        large = store_table(sizes.where(F.col("count") > most).select("mask", "part"), "large-parts")
        if large.isEmpty():
            break
        done.append(open_parts.join(large, ["mask", "part"], "left_anti").select("code", "mask", "part"))
        children = F.create_map(*(x for m in masks for x in (
            F.lit(signed(m)).cast("long"), F.array(*(F.lit(signed(c)).cast("long") for c in split_bits(m))))))
        masks = [c for m in masks for c in split_bits(m)]
        open_parts = (open_parts.join(large, ["mask", "part"], "left_semi")
                      .select("code", F.explode(children[F.col("mask")]).alias("mask"))
                      .withColumn("part", F.col("code").bitwiseAND(F.col("mask"))))
    for part in done:
        open_parts = open_parts.unionByName(part)
    return open_parts


def near_links(codes: DataFrame, distance: int = 2, most: int = 20_000) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct values of ``code`` within ``distance`` bits (2 at most).

    Each set found in a part gives a link from every member to its first, so
    dense sets do not give all their pairs.
    """
    if not 0 <= distance <= 2:
        raise ValueError("distance must be 0, 1 or 2")
    fields = StructType([StructField("a", LongType()), StructField("b", LongType())])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            now = np.stack([batch[c].to_numpy() for c in ("code", "mask", "part")])
            now = now if rest is None else np.hstack([rest, now])
            last = (now[1:] == now[1:, -1:]).all(axis=0)
            rest, now = now[:, last], now[:, ~last]
            yield from sets(now)
        if rest is not None:
            yield from sets(rest)

    def sets(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        if rows.shape[1] > 1:
            new = np.r_[False, (rows[1:, 1:] != rows[1:, :-1]).any(axis=0)]
            found, first = linked_sets(rows[0].view(np.uint64), np.cumsum(new), distance)
            other = first != np.arange(len(found))
            found = found.view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found[other]), pa.array(found[first[other]])], ["a", "b"])

    dealt = deal(codes, most).repartition("mask", "part").sortWithinPartitions("mask", "part")
    return dealt.select("code", "mask", "part").mapInArrow(link, fields)


def near_groups(documents: DataFrame, distance: int = 2) -> DataFrame:
    """Group documents whose ``fingerprint`` differs in at most ``distance`` bits, directly or through others.

    Adds ``component_id``, the smallest ``doc_id`` of the group, and ``stays``,
    true for exactly one row of each group: a row of that id. Null ids come
    last, so a group's ``component_id`` is null only if all its ids are. Input
    columns with these two names are replaced; other columns are kept.
    """
    rows = store_table(documents.drop("component_id", "stays").withColumn("_row", F.monotonically_increasing_id()),
                       "fingerprinted")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row")).alias("first")
    codes = store_table(rows.groupBy(F.col("fingerprint").alias("code")).agg(first), "fingerprints")
    sets = store_table(components(near_links(codes.select("code"), distance)), "fingerprint-sets")
    joined = codes.join(sets.withColumnRenamed("node", "code"), "code", "left").withColumn(
        "component", F.coalesce("component", "code"))
    firsts = joined.groupBy("component").agg(F.min("first").alias("first"))
    found = joined.select("code", "component").join(firsts, "component").select(
        F.col("code").alias("fingerprint"), F.col("first.doc_id").alias("component_id"), F.col("first._row").alias("_first"))
    return rows.join(found, "fingerprint").withColumn("stays", F.col("_row") == F.col("_first")).drop("_row", "_first")
