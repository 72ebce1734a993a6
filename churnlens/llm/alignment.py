"""Align the tokens of two tokenizers and find which tokens correspond across a corpus.

Where tokens of both tokenizers end at the same byte, a text is cut into groups;
tokens of one group are linked. How well two ids fit is the number of documents
that hold them linked. These counts come from an external count: tasks sort
(pair, document) records into compressed runs, dealt by the first id; the runs
of each part are merged through a heap, a bounded number at a time. In the
merged order all pairs of a first id stand together, so its highest count is
known at once, and a second look at the runs carries the counts back to the
documents.
"""

from __future__ import annotations

import base64
import heapq
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from churnlens.session import store_table

#: How the byte-level tokenizer cuts a text before it merges bytes.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Parts into which pairs are dealt by the lowest bits of their first id.
PARTS = 16
#: Bits of a token id, and of a document's place in its run.
ID_BITS, PLACE_BITS = 20, 16
#: Words after which a task closes its runs, and different words that it remembers from then on.
RUN_WORDS, WORDS = 500_000, 250_000
#: Pairs in a block of a run, and runs that are merged at once.
BLOCK, FAN = 1 << 16, 64

LINKED = ("row long, n_a long, n_b long, n_groups long, n_links long, groups string, run long, part long, "
          "pairs array<binary>, held array<binary>, places binary, times binary, rows binary")


def packed(values: np.ndarray) -> bytes:
    return zstandard.compress(values.tobytes())


def unpacked(data: bytes, kind: type = np.int64) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), kind)


def blocks_of(pairs: np.ndarray, held: np.ndarray) -> dict[str, list[bytes]]:
    """Sorted pairs and their counts as compressed blocks; pairs are stored as differences."""
    cuts = range(0, len(pairs), BLOCK)
    return {"pairs": [packed(np.diff(pairs[i:i + BLOCK], prepend=0)) for i in cuts],
            "held": [packed(held[i:i + BLOCK]) for i in cuts]}


def read_blocks(run: dict[str, list[bytes]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for pairs, held in zip(run["pairs"], run["held"]):
        yield np.cumsum(unpacked(pairs)), unpacked(held)


def merge_runs(runs: list[Iterator[tuple[np.ndarray, np.ndarray]]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Merge sorted runs of (pairs, counts), adding up the counts of equal pairs.

    One block of each run is open. The heap tells whose block ends first; all
    pairs up to there are complete and leave together.
    """
    opened, heap = {}, []

    def open_next(i: int) -> None:
        if block := next(runs[i], None):
            opened[i] = block
            heapq.heappush(heap, (int(block[0][-1]), i))

    for i in range(len(runs)):
        open_next(i)
    while heap:
        end, done = heap[0][0], []
        for i, (pairs, held) in opened.items():
            cut = np.searchsorted(pairs, end, "right")
            done.append((pairs[:cut], held[:cut]))
            opened[i] = pairs[cut:], held[cut:]
        while heap and heap[0][0] <= end:
            open_next(heapq.heappop(heap)[1])
        pairs, held = map(np.concatenate, zip(*done))
        order = np.argsort(pairs, kind="stable")
        pairs = pairs[order]
        first = np.flatnonzero(np.diff(pairs, prepend=-1))
        yield pairs[first], np.add.reduceat(held[order], first)


class Words:
    """Words with their aligned tokens. A word starts at a space after a character that is not white space."""

    def __init__(self, ranks: str, pieces: bytes):
        ids = {base64.b64decode(token): int(i) for token, i in map(str.split, ranks.splitlines())}
        self.first = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ids, special_tokens={})
        self.first_bytes = {i: token for token, i in ids.items()}
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        names = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.second_bytes = [bytes([int(x[3:5], 16)]) if self.second.is_byte(i) else x.replace("▁", " ").encode()
                             for i, x in enumerate(names)]
        self.lengths = [np.array([len(self.first_bytes.get(i, b"")) for i in range(max(self.first_bytes) + 1)]),
                        np.array([len(x) for x in self.second_bytes])]
        self.space = self.first.encode_ordinary(" "), [self.second.piece_to_id("▁")]
        self.signs = [*map(str, range(max(map(len, self.lengths)))), ",", "|", ";", "\n"]
        across = any(re.search("[^▁]▁", x) for x in names)  # then only whole texts give the right tokens
        self.cut = re.compile(r"(?!)" if across else r"(?<=\S)(?= )")
        self.forget()

    def forget(self) -> None:
        self.place = defaultdict()
        self.place.default_factory = self.place.__len__  # new words are numbered as they come
        self.groups, self.unusable = [], set()
        self.sizes, self.pairs = np.zeros((0, 4), np.int64), np.zeros(0, np.int64)

    def of(self, text: str) -> list[int]:
        """The places of the text's words, a space put before the first."""
        return list(map(self.place.__getitem__, self.cut.split(" " + text)))

    def learn(self) -> None:
        """Cut the tokens of all new words into groups. Words that their tokens do not spell are unusable."""
        new = list(islice(self.place, len(self.groups), None))
        if not new:
            return
        both = [list(map(self.first.encode_ordinary, new)), self.second.encode([w[1:] for w in new], num_threads=1)]
        for i, word in enumerate(new):
            if word == " ":
                both[1][i] = self.space[1]
        tables = self.first_bytes, self.second_bytes
        ends = np.cumsum([len(w.encode()) for w in new])
        if not all(self.spells(side, table, new, ends) for side, table in zip(both, tables)):
            for i, word in enumerate(new):
                if not all(b"".join(map(table.__getitem__, side[i])) == word.encode() for side, table in zip(both, tables)):
                    self.unusable.add(len(self.groups) + i)
                    both[0][i], both[1][i] = self.space
        (a, n_a), (b, n_b) = ((np.fromiter(chain.from_iterable(x), np.int64), np.array(list(map(len, x)))) for x in both)
        end_a, end_b = np.cumsum(self.lengths[0][a]), np.cumsum(self.lengths[1][b])
        cuts = np.intersect1d(end_a, end_b, assume_unique=True)
        of_a, of_b = np.searchsorted(cuts, end_a), np.searchsorted(cuts, end_b)
        last_a, last_b = np.cumsum(np.bincount(of_a)), np.cumsum(np.bincount(of_b))
        first_b = np.r_[0, last_b[:-1]]
        comma, bar, semicolon, line_end = range(len(self.signs) - 4, len(self.signs))
        signs = np.empty((len(a) + len(b), 2), np.int64)  # an id and what follows it
        i, j = np.arange(len(a)), np.arange(len(b))
        signs[i + first_b[of_a]] = np.column_stack([a, np.where(i + 1 == last_a[of_a], bar, comma)])
        after = np.where(j + 1 == last_b[of_b], semicolon, comma)
        after[np.cumsum(n_b) - 1] = line_end
        signs[j + last_a[of_b]] = np.column_stack([b, after])
        self.groups += "".join(map(self.signs.__getitem__, signs.ravel().tolist())).split("\n")[:-1]
        each = (last_b - first_b)[of_a]
        self.pairs = np.r_[self.pairs, np.repeat(a << ID_BITS, each) | b[stretches(first_b[of_a], each)]]
        n_groups = np.diff(of_a[np.cumsum(n_a) - 1] + 1, prepend=0)
        self.sizes = np.vstack([self.sizes, np.column_stack([n_a, n_b, n_groups, np.add.reduceat(each, np.cumsum(n_a) - n_a)])])

    @staticmethod
    def spells(tokens: list[list[int]], table, words: list[str], ends: np.ndarray) -> bool:
        """Whether the tokens of all words spell exactly these words, which end at these bytes."""
        spelled = list(map(table.__getitem__, chain.from_iterable(tokens)))
        found = np.cumsum([0, *map(len, spelled)])[np.cumsum(list(map(len, tokens)))]
        return np.array_equal(found, ends) and b"".join(spelled) == "".join(words).encode()


def stretches(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All places from each start on, as many as its length."""
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


def close_run(words: Words, rows: list[int], texts: list[list[int]]) -> Iterator[dict]:
    """The rows of some texts, then one run of (pair, text) records for each part."""
    words.learn()
    texts = [own if words.unusable.isdisjoint(own) else [] for own in texts]
    for row, own in zip(rows, texts):
        total = words.sizes[own].sum(axis=0).tolist()
        yield dict(zip(("row", "n_a", "n_b", "n_groups", "n_links"), (row, *total)),
                   groups=";".join(map(words.groups.__getitem__, own)))
    links, every = words.sizes[:, 3], np.fromiter(chain.from_iterable(texts), np.int64)
    each = links[every]
    pairs = words.pairs[stretches((np.cumsum(links) - links)[every], each)]
    place = np.repeat(np.repeat(np.arange(len(texts)), [len(t) for t in texts]), each)
    records = ((pairs >> ID_BITS) % PARTS << 2 * ID_BITS | pairs) << PLACE_BITS | place
    records, times = np.unique(records, return_counts=True)
    pairs, place = records >> PLACE_BITS, (records & (1 << PLACE_BITS) - 1).astype(np.uint16)
    cuts = np.searchsorted(pairs >> 2 * ID_BITS, np.arange(PARTS + 1))
    for part, (i, j) in enumerate(zip(cuts, cuts[1:])):
        if i < j:
            own, held = np.unique(pairs[i:j] & (1 << 2 * ID_BITS) - 1, return_counts=True)
            yield {"run": rows[0], "part": part, **blocks_of(own, held), "places": packed(place[i:j]),
                   "times": packed(times[i:j].astype(np.uint32)), "rows": packed(np.array(rows))}


def align(documents: DataFrame, ranks: str, pieces: bytes) -> DataFrame:
    """Align each whole ``text`` under a byte-level tokenizer (a: file of ranks) and a piece tokenizer (b: its model).

    Both see the text with a space before it, and special tokens' strings as
    plain text. Rows with a ``doc_id`` column hold one document each: ``n_a`` and
    ``n_b`` tokens, ``n_groups``, ``n_links`` (pairs of tokens within a group)
    and ``groups``, the ids as in ``a1,a2|b1;a3|b2,b3``. Null and empty texts, and
    texts that the tokens of either do not spell exactly, have zeros and ''.
    The other rows are runs for :func:`add_support`. Extra columns are dropped.
    """
    rows = documents.select("doc_id", "text").withColumn("row", F.monotonically_increasing_id())
    schema = StructType([*rows.select("doc_id").schema.fields, *StructType.fromDDL(LINKED).fields])
    kind = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, ids, texts, size = Words(ranks, pieces), {}, [], 0

        def close() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist(
                [{"doc_id": ids.get(x.get("row")), **x} for x in close_run(words, list(ids), texts)], kind)

        for batch in batches:
            for doc_id, text, row in ((x.as_py() for x in values) for values in zip(*batch.columns)):
                ids[row] = doc_id
                texts.append(words.of(text) if text else [])
                size += len(texts[-1])
                if size > RUN_WORDS or len(texts) >> PLACE_BITS:
                    yield close()
                    ids, texts, size = {}, [], 0
                    if len(words.place) > WORDS:
                        words.forget()
        if texts:
            yield close()

    return rows.mapInArrow(run, schema)


def merged(runs: DataFrame) -> DataFrame:
    """``part``, ``pairs`` and ``held``: how many documents hold each pair, one row for each part.

    As long as there are many runs, groups of about ``FAN`` are merged first.
    """

    def merge(table: pa.Table) -> pa.Table:
        pairs, held = map(np.concatenate, zip(*merge_runs([read_blocks(run) for run in table.to_pylist()])))
        return pa.Table.from_pylist([{"run": table["run"][0].as_py(), "part": table["part"][0].as_py(), **blocks_of(pairs, held)}])

    runs = runs.select("run", "part", "pairs", "held")
    while True:
        groups = groups_of_runs(runs)
        runs = store_table(runs.withColumn("run", in_group(groups)).groupBy("part", "run").applyInArrow(
            merge, "run long, part long, pairs array<binary>, held array<binary>"), "merged-runs")
        if groups == 1:
            return runs.drop("run")


def groups_of_runs(runs: DataFrame) -> int:
    return max(1, -(-runs.select("run").distinct().count() // FAN))


def in_group(groups: int):
    """A run's group. An int like the groups of the counts: equal numbers of two types go to different partitions."""
    return F.pmod(F.xxhash64("run"), F.lit(groups)).cast("int").alias("group")


def carry_back(counts: pa.Table, runs: pa.Table) -> pa.Table:
    """What each text of these runs gets from their pairs: links with the highest count, and the sum of counts."""
    found = []
    if len(counts) and len(runs):
        pairs, held = map(np.concatenate, zip(*read_blocks(counts.to_pylist()[0])))
        starts = np.flatnonzero(np.diff(pairs >> ID_BITS, prepend=-1))
        best = held == np.repeat(np.maximum.reduceat(held, starts), np.diff(starts, append=len(pairs)))
        for run in runs.select(["pairs", "held", "places", "times", "rows"]).to_pylist():
            own, each = map(np.concatenate, zip(*read_blocks(run)))
            at = np.repeat(np.searchsorted(pairs, own), each)
            place, times = unpacked(run["places"], np.uint16), unpacked(run["times"], np.uint32).astype(np.int64)
            order = np.argsort(place, kind="stable")
            texts = np.flatnonzero(np.diff(place[order].astype(np.int64), prepend=-1))
            found.append((unpacked(run["rows"])[place[order][texts]], np.add.reduceat((times * best[at])[order], texts),
                          np.add.reduceat((times * held[at])[order], texts)))
    columns = map(np.concatenate, zip(*found)) if found else [np.zeros(0, np.int64)] * 3
    return pa.table(dict(zip(("row", "n_best", "count_sum"), columns)))


def add_support(aligned: DataFrame, make: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """How well the corpus supports the links of each document of :func:`align`.

    Adds ``n_best``, the links whose pair is held by as many documents as any
    pair of its first id (ties included), and ``count_sum``, the documents
    that hold a link's pair, summed over links. ``make`` may change the columns
    of the aligned rows before they are stored, for instance to keep only a
    digest of the long ``groups``.
    """
    stored = store_table(make(aligned), "aligned-tokens")
    runs = stored.where("part is not null").select("run", "part", "pairs", "held", "places", "times", "rows")
    groups = groups_of_runs(runs)
    counts = merged(runs).withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    back = counts.groupBy("part", "group").cogroup(runs.groupBy("part", in_group(groups))).applyInArrow(
        carry_back, "row long, n_best long, count_sum long")
    sums = back.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    texts = stored.where("part is null").drop("run", "part", "pairs", "held", "places", "times", "rows")
    return texts.join(sums, "row", "left").na.fill(0, ["n_best", "count_sum"]).drop("row")
