"""Text probabilities from word and word-pair counts over a whole corpus.

Exact word counts live in a table. The most frequent words are also handed to
the workers; words beyond them meet their counts in a join, so what is handed
out stays bounded while the vocabulary grows. Counts of all word pairs are kept
in a log-frequency Bloom filter: a pair with quantised count ``q`` is entered as
(pair, 1) to (pair, q), and probing the levels in turn until one is missing
gives ``q`` back. A pair is never underestimated and rarely overestimated. The
filter is dealt into shards of bounded size, which are probed one after another.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType, StructField, StructType

from churnlens.llm.text import spaced_words
from churnlens.session import store_table

#: Stands for the end of a text, and for what comes before its first word.
END = b""
#: Bits of one block of the filter; all probes of an entry fall into one block.
BLOCK_BITS = 1 << 19
PROBES = 4
#: Rows after which a task hands on the counts that it holds.
HELD = 3_000_000
#: Tokens whose probabilities are looked up at once.
TOGETHER = 500_000
#: Odd, so that pairs of word keys spread over all 64-bit keys.
PAIR_FACTOR = 0x1E3779B97F4A7C15
#: Stands in for the second word in the key of a single word.
ALONE = 0x2545F4914F6CDD1D


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys evenly over all 64-bit values."""
    keys = keys.astype(np.uint64)
    keys = (keys ^ keys >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ keys >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return keys ^ keys >> np.uint64(31)


def entry_bits(spread: np.ndarray, level: np.ndarray | int) -> np.ndarray:
    """The places of the probes of mixed keys at their levels in a block, one row for each probe."""
    spread = mix(spread + np.uint64(0x9E3779B97F4A7C15) * np.asarray(level, np.uint64))
    return np.stack([spread >> np.uint64(15 * i) & np.uint64(BLOCK_BITS - 1) for i in range(PROBES)]).astype(np.int64)


def block_of(spread: np.ndarray, blocks: int) -> np.ndarray:
    """The block of each mixed key."""
    return (spread % np.uint64(blocks)).astype(np.int64)


def quantised(count: int) -> int:
    """1 for 1, 2 for 2 and 3, 3 for 4 to 7, and so on."""
    return count.bit_length()


class CountFilter:
    """A log-frequency Bloom filter of ``blocks`` blocks.

    ``shards`` are broadcast arrays with one row of bytes for each block, all
    but the last of ``shard_blocks`` rows.
    """

    def __init__(self, blocks: int, shard_blocks: int, shards: list[Broadcast]):
        self.blocks, self.shard_blocks, self.shards = blocks, shard_blocks, shards

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Each key's level, 0 for keys without one. Level n holds counts from 2 ** (n - 1) to 2 ** n - 1."""
        keys, place = np.unique(keys, return_inverse=True)
        levels, spread = np.zeros(len(keys), np.int64), mix(keys)
        blocks = block_of(spread, self.blocks)
        for i, shard in enumerate(self.shards):
            own = np.flatnonzero(blocks // self.shard_blocks == i) if len(self.shards) > 1 else np.arange(len(keys))
            levels[own] = levels_in(shard.value, blocks[own] - i * self.shard_blocks, spread[own])
            if len(self.shards) > 1:  # only one shard is in memory at a time; the next use reads it from disk again
                vars(shard).pop("_value", None)
        return levels[place]


def levels_in(bits: np.ndarray, blocks: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """The highest level up to which each mixed key is entered in its block of ``bits``."""
    levels, open_ones, level = np.zeros(len(spread), np.int64), np.arange(len(spread)), 0
    while len(open_ones):
        level += 1
        probes = entry_bits(spread[open_ones], level)
        for i in range(PROBES):
            at = probes[i]
            held = (bits[blocks[open_ones], at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)
            open_ones, probes = open_ones[held], probes[:, held]
        levels[open_ones] = level
    return levels


def build_filter(pairs: DataFrame, bits_per_entry: int, shard_mb: float) -> CountFilter:
    """Enter every ``pair`` with its count ``n``; each block is filled by one task.

    The filter has as many shards of at most ``shard_mb`` (one block at least)
    as its entries need.
    """
    level = F.length(F.bin("n"))
    entries = pairs.agg(F.coalesce(F.sum(level), F.lit(0))).first()[0]
    blocks = max(1, -(-entries * bits_per_entry // BLOCK_BITS))
    shard_blocks = max(1, int(shard_mb * 8_000_000 // BLOCK_BITS))

    def fill(table: pa.Table) -> pa.Table:
        keys, levels = table["pair"].to_numpy(), table["level"].to_numpy()
        each = np.repeat(keys, levels)
        step = np.arange(len(each)) - np.repeat(np.cumsum(levels) - levels, levels) + 1
        held = np.zeros(BLOCK_BITS, np.uint8)
        held[entry_bits(mix(each), step)] = 1
        return pa.table({"block": [table["block"][0].as_py()], "bits": [np.packbits(held, bitorder="little").tobytes()]})

    def blocks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = block_of(mix(batch["pair"].to_numpy()), blocks)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(block)], ["pair", "level", "block"])

    dealt = pairs.select("pair", level.cast("long").alias("level")).mapInArrow(blocks_of, "pair long, level long, block long")
    filled = store_table(dealt.groupBy("block").applyInArrow(fill, "block long, bits binary"), "pair-filter")
    shards = []
    for start in range(0, blocks, shard_blocks):
        bits = np.zeros((min(shard_blocks, blocks - start), BLOCK_BITS // 8), np.uint8)
        for row in filled.where(F.col("block").between(start, start + len(bits) - 1)).collect():
            bits[row["block"] - start] = np.frombuffer(row["bits"], np.uint8)
        shards.append(pairs.sparkSession.sparkContext.broadcast(bits))
    return CountFilter(blocks, shard_blocks, shards)


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` (binary) and its count ``n`` over all whole texts; the empty word counts their ends."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = Counter()
        for batch in batches:
            for text in batch[0]:
                held.update(spaced_words(text.as_py()))
                held[END] += 1
                if len(held) > HELD // 4:
                    yield rows(held)
                    held = Counter()
        yield rows(held)

    def rows(held: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.binary()), pa.array(held.values(), pa.int64())],
                                          ["word", "n"])

    counted = texts.select(F.col("text").cast("binary")).mapInArrow(count, "word binary, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def word_keys(tokens: list[bytes]) -> np.ndarray:
    """A 64-bit key for each word, the same in all tasks: Spark gives every Python worker one hash seed."""
    if os.environ.get("PYTHONHASHSEED", "random") == "random":
        raise RuntimeError("PYTHONHASHSEED must be one number for all workers, as Spark sets it by itself")
    return np.fromiter(map(hash, tokens), np.int64, len(tokens))


def pair_keys(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """A 64-bit key for each pair of word keys; with ``ALONE`` as the second, one for the first word by itself."""
    return first * np.int64(PAIR_FACTOR) + second


def count_pairs(texts: DataFrame) -> DataFrame:
    """``pair``, the key of two neighbouring words, and its count ``n`` over all whole texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, tokens = [], 0, [END]
        for batch in batches:
            for text in batch[0]:
                tokens += [*spaced_words(text.as_py()), END]
                if len(tokens) > TOGETHER:
                    held.append(keys_of(tokens))
                    size, tokens = size + len(held[-1]), [END]
                    if size > HELD:
                        yield rows(held)
                        held, size = [], 0
        yield rows([*held, keys_of(tokens)])

    def keys_of(tokens: list[bytes]) -> np.ndarray:
        line = word_keys(tokens)
        return pair_keys(line[:-1], line[1:])

    def rows(held: list[np.ndarray]) -> pa.RecordBatch:
        pairs, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n.astype(np.int64))], ["pair", "n"])

    counted = texts.select(F.col("text").cast("binary")).mapInArrow(count, "pair long, n long")
    return counted.groupBy("pair").agg(F.sum("n").alias("n"))


def single_words(words: DataFrame) -> DataFrame:
    """Counted words in the form of counted pairs."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pair_keys(word_keys(batch["word"].to_pylist()), ALONE)
            yield pa.RecordBatch.from_arrays([pa.array(keys), batch["n"]], ["pair", "n"])

    return words.select("word", "n").mapInArrow(keyed, "pair long, n long")


PARTS = StructType([
    StructField("n_tokens", LongType()), StructField("n_known", LongType()), StructField("base", DoubleType()),
    StructField("score", DoubleType()), StructField("rare", ArrayType(StructType([
        StructField("word", BinaryType()), StructField("share", DoubleType())])))])


def score_texts(documents: DataFrame, training: DataFrame, frequent_words: int = 150_000, pair_share: float = 0.3,
                bits_per_entry: int = 8, shard_mb: float = 96) -> DataFrame:
    """Log10 probabilities of all whole texts under counts of the ``training`` texts.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (tokens
    seen in training), ``train_tokens``, ``base_score`` (each token by its own
    count plus one) and ``score``: for a token after another, ``pair_share`` of
    the probability comes from their pair count and the rest is the base.
    Pairs of all words count; ``frequent_words`` only sets how many words have
    their counts at hand without a join, and ``shard_mb`` how much of the pair
    filter a worker holds at once.
    Null and empty texts are an end alone. Repeated documents each get a row.
    Without training texts every token is unseen and all have the same chance.
    """
    words = store_table(count_words(training), "word-counts")
    total, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    whole = math.log10(total + kinds + 1)
    top = words.orderBy(F.desc("n"), "word").limit(frequent_words).collect()
    context = documents.sparkSession.sparkContext
    places = context.broadcast({bytes(r["word"]): i for i, r in enumerate(top)})
    counts = context.broadcast(np.array([r["n"] for r in top], np.int64))
    pairs = build_filter(store_table(count_pairs(training).unionByName(single_words(words)), "pair-counts"),
                         bits_per_entry, shard_mb)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        place, known = places.value.get, np.append(counts.value, 0)
        chance, most = (known + 1) / 10 ** whole, 2.0 ** np.ceil(np.log2(known + 1)) - 1

        def part(tokens: list[bytes], starts: list[int]) -> pa.Array:
            line = np.fromiter(map(place, [END, *tokens], repeat(-1)), np.int64, len(tokens) + 1)
            keys = word_keys([END, *tokens])
            before, line = line[:-1], line[1:]
            # the least that a pair can count over the most that its first word can: such shares add up to 1 at most
            level, held = pairs.levels(pair_keys(keys[:-1], keys[1:])), most[before]
            share = np.where(level > 0, 2.0 ** (level - 1), 0.0)
            after_rare = np.flatnonzero((before < 0) & (share > 0))
            if len(after_rare):
                held[after_rare] = 2.0 ** pairs.levels(pair_keys(keys[after_rare], ALONE)) - 1
            share = np.minimum(1, share / np.maximum(held, 1))
            frequent, mixed = line >= 0, (1 - pair_share) * chance[line] + pair_share * share
            sums = [np.add.reduceat(x, starts) for x in (
                np.ones(len(line), np.int64), frequent.astype(np.int64), np.where(frequent, np.log10(chance[line]), 0),
                np.where(frequent, np.log10(mixed), 0))]
            others = np.flatnonzero(~frequent)
            rare = pa.StructArray.from_arrays(
                [pa.array([tokens[i] for i in others], pa.binary()), pa.array(share[others])], ["word", "share"])
            ends = np.r_[0, np.cumsum(sums[0] - sums[1])].astype(np.int32)
            return pa.StructArray.from_arrays([*map(pa.array, sums), pa.ListArray.from_arrays(ends, rare)], PARTS.names)

        for batch in batches:
            done, tokens, starts = [pa.array([], to_arrow_type(PARTS))], [], []
            for text in batch:
                starts.append(len(tokens))
                tokens += [*spaced_words(text.as_py()), END]
                if len(tokens) > TOGETHER:
                    done.append(part(tokens, starts).cast(done[0].type))
                    tokens, starts = [], []
            if tokens:
                done.append(part(tokens, starts).cast(done[0].type))
            yield pa.concat_arrays(done)

    scored = F.arrow_udf(score, PARTS).asNondeterministic()(F.col("text").cast("binary"))
    parts = store_table(documents.select("doc_id", F.monotonically_increasing_id().alias("row"),
                                         scored.alias("part")), "scored-texts")
    rare = parts.select("row", F.explode("part.rare").alias("rare")).select("row", "rare.*").join(words, "word", "left")
    base = F.log10(F.coalesce("n", F.lit(0)) + 1) - whole
    rare = rare.groupBy("row").agg(
        F.count("n").alias("known"), F.sum(base).alias("base"),
        F.sum(F.log10((1 - pair_share) * F.pow(F.lit(10.0), base) + pair_share * F.col("share"))).alias("mixed"))
    return parts.join(rare, "row", "left").na.fill(0, ["known", "base", "mixed"]).select(
        "doc_id", "part.n_tokens", (F.col("part.n_known") + F.col("known")).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (F.col("part.base") + F.col("base")).alias("base_score"),
        (F.col("part.score") + F.col("mixed")).alias("score"))
