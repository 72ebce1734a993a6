"""Packing token sequences into windows of a fixed length, in bounded space.

Each partition keeps a fixed number of open windows. A document goes, uncut,
into the fullest window that has room for it; where none has, its head tops up
the fullest window, which is then complete, and the rest is placed again. What
is left in the open windows at the end is merged: first within the partition,
then across groups of partitions. A last remainder becomes windows whose
lengths are powers of two, so nothing is ever padded.
"""

from __future__ import annotations

import json
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, BooleanType, LongType, StructField, StructType

from churnlens.session import store_table

#: Bytes of a token id, which is kept as little-endian unsigned 32 bits.
WIDE = 4
#: Marks tokens that end a word, in vocabularies that have word ends.
WORD_END = "</w>"
#: Signs that may follow a word without changing its own tokens.
SIGNS = ".,;:!?%*&#$|\")"
#: Partitions whose last windows meet in one merging task: at most this many windows.
MERGED_PARTITIONS = 1024
#: Complete windows after which a task hands them on.
HELD = 1024


class WordEncoder:
    """Token ids of plain words of a byte-level vocabulary with word ends.

    Ranked merges of byte strings give the same ids as the vocabulary's own
    merges, several times faster. A zero byte stands for the end of a word, so
    it is joined to the last byte before all other merges.
    """

    def __init__(self, vocabulary: dict[str, int]):
        import tiktoken

        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}
        ranks, self.ids, self.ends = {}, np.zeros(3 * len(vocabulary), "<u4"), np.zeros(3 * len(vocabulary), bool)
        for token, number in vocabulary.items():
            word = token.removesuffix(WORD_END)
            if any(c not in byte_of for c in word) or token.startswith("<|"):
                continue
            ended = token != word
            rank = number if len(word) > 1 else number + (0 if ended else 2 * len(vocabulary))
            rank = rank - 256 if len(word) == 1 and ended else rank
            ranks[bytes(byte_of[c] for c in word) + b"\0" * ended] = rank
            self.ids[rank], self.ends[rank] = number, ended
        self.encoding = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})

    def encode(self, words: list[str]) -> list[bytes]:
        if not words:
            return []
        found = np.array(self.encoding.encode_ordinary("\0".join(words) + "\0"))
        ids, ends = self.ids[found].tobytes(), (np.flatnonzero(self.ends[found]) + 1) * WIDE
        return [ids[i:j] for i, j in zip([0, *ends.tolist()], ends.tolist())]


class TokenIds:
    """Token ids of texts, with those of recent words kept for reuse.

    The vocabulary's rules never look across white space, so a text's ids are
    those of its words in turn, and they part letters from the signs after them.
    """

    def __init__(self, tokenizer_json: str, most_words: int = 400_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        model = json.loads(tokenizer_json)["model"]
        self.plain = WordEncoder(model["vocab"]) if model.get("end_of_word_suffix") == WORD_END else None
        self.most_words, self.known = most_words, {}

    def learn(self, words: set[str]) -> None:
        """Encode words that are not known yet."""
        if len(self.known) > self.most_words:
            self.known.clear()
        plain, other = {}, set()
        for word in words:
            if word in self.known:
                continue
            stem = word.rstrip(SIGNS)
            lower = stem.lower()
            if self.plain and lower.isalpha() and "\u03a3" not in stem and unicodedata.is_normalized("NFC", stem):
                plain[word] = lower, word[len(stem):]
                if plain[word][1] not in self.known:
                    other.add(plain[word][1])
            else:
                other.add(word)
        other = list(other)
        for word, found in zip(other, self.tokenizer.encode_batch_fast(other, add_special_tokens=False)):
            self.known[word] = np.array(found.ids, "<u4").tobytes()
        stems = list({stem for stem, _ in plain.values()})
        ids = dict(zip(stems, self.plain.encode(stems))) if plain else {}
        for word, (stem, signs) in plain.items():
            self.known[word] = ids[stem] + self.known[signs]

    def encode(self, text: str) -> bytes:
        words = text.replace("\n", " ").split(" ")
        try:
            return b"".join(map(self.known.__getitem__, words))
        except KeyError:
            self.learn(set(words))
            return b"".join(map(self.known.__getitem__, words))


TOKENIZERS: dict[int, TokenIds] = {}


def token_ids_of(tokenizer_json: str) -> TokenIds:
    """This process's encoder for a tokenizer; its known words serve all tasks that run here."""
    key = zlib.crc32(tokenizer_json.encode())
    if key not in TOKENIZERS:
        TOKENIZERS[key] = TokenIds(tokenizer_json)
    return TOKENIZERS[key]


class OpenWindows:
    """At most ``most`` open windows of ``size`` tokens; ``done`` collects complete ones.

    A piece is (document id, its first token's place in the document, its ids,
    the document's length).
    """

    def __init__(self, size: int, most: int):
        self.size, self.most = size, most
        self.windows: list[list[tuple]] = []
        self.filled: list[int] = []
        self.done: list[list[tuple]] = []

    def put(self, i: int, piece: tuple) -> None:
        self.windows[i].append(piece)
        self.filled[i] += len(piece[2]) // WIDE
        if self.filled[i] == self.size:
            self.done.append(self.windows.pop(i))
            self.filled.pop(i)

    def place(self, piece: tuple) -> None:
        doc, start, ids, total = piece
        while n := len(ids) // WIDE:
            fits = [f for f in self.filled if f + n <= self.size]
            if n < self.size and fits:
                return self.put(self.filled.index(max(fits)), (doc, start, ids, total))
            if n >= self.size or len(self.windows) < self.most:
                self.windows.append([])
                self.filled.append(0)
                i = len(self.windows) - 1
            else:
                i = self.filled.index(max(self.filled))
            room = min(self.size - self.filled[i], n)
            self.put(i, (doc, start, ids[:room * WIDE], total))
            start, ids = start + room, ids[room * WIDE:]

    def merge(self) -> list[tuple]:
        """Top up the fullest windows with the pieces of the emptiest; return the last window's pieces."""
        rest = [w for _, w in sorted(zip(self.filled, self.windows), key=lambda x: x[0])]
        self.windows, self.filled, self.most = [], [], 1
        while rest:
            for piece in rest.pop():
                self.place(piece)
        return self.windows[0] if self.windows else []


def powers_of_two(pieces: list[tuple]) -> Iterator[list[tuple]]:
    """Cut a remainder into windows whose lengths are falling powers of two."""
    left = sum(len(p[2]) // WIDE for p in pieces)
    pieces = pieces[::-1]
    while left:
        room = 1 << (left.bit_length() - 1)
        left -= room
        window = []
        while room:
            doc, start, ids, total = pieces.pop()
            n = min(room, len(ids) // WIDE)
            window.append((doc, start, ids[:n * WIDE], total))
            if len(ids) > n * WIDE:
                pieces.append((doc, start + n, ids[n * WIDE:], total))
            room -= n
        yield window


def piece_rows(windows: list[list[tuple]], first_id: int, complete: bool, schema: pa.Schema) -> pa.RecordBatch:
    """One row for each piece; windows are numbered from ``first_id``, and ``complete`` tells whether they are final."""
    rows = []
    for number, window in enumerate(windows, first_id):
        offset = 0
        for doc, start, ids, total in window:
            n = len(ids) // WIDE
            rows.append((doc, start, n, total, number, offset, ids, complete))
            offset += n
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * len(schema), schema.types)], schema=schema)


def pack(documents: DataFrame, tokenizer_json: str, window: int = 2048, open_windows: int = 32,
         end_id: int = 1) -> DataFrame:
    """Pack every document's tokens, each text followed by ``end_id``, into sequences of ``window`` tokens.

    ``window`` is a power of two. One row for each piece of a document:
    ``doc_id``, ``start`` (the document's tokens before it), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` in that sequence and ``ids``,
    its token ids as little-endian unsigned 32-bit numbers. The pieces of a
    sequence, joined by ``offset``, are its tokens. Null and empty texts are the end token alone; documents with
    null or repeated ids are packed like any others.
    """
    names = ("start", "length", "doc_tokens", "sequence_id", "offset")
    fields = StructType([documents.schema["doc_id"], *(StructField(n, LongType()) for n in names),
                         StructField("ids", BinaryType()), StructField("complete", BooleanType())])
    schema = to_arrow_schema(fields)
    tokenizer = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = token_ids_of(tokenizer.value), np.array([end_id], "<u4").tobytes()
        space, number = OpenWindows(window, open_windows), TaskContext.get().partitionId() << 32
        for batch in batches:
            for doc, text in zip(batch[0], batch[1]):
                ids = encoder.encode(text.as_py() or "") + end
                space.place((doc.as_py(), 0, ids, len(ids) // WIDE))
                if len(space.done) >= HELD:
                    yield piece_rows(space.done, number, True, schema)
                    number += len(space.done)
                    space.done = []
        last = space.merge()
        yield piece_rows(space.done, number, True, schema)
        yield piece_rows([last], number + len(space.done), False, schema)

    def merge(table: pa.Table) -> pa.Table:
        table = table.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
        space = OpenWindows(window, 1)
        for row in zip(*(table[c].to_pylist() for c in ("doc_id", "start", "ids", "doc_tokens"))):
            space.place(row)
        first = -((table["sequence_id"][0].as_py() >> 32) // MERGED_PARTITIONS + 1 << 32)
        return pa.Table.from_batches(
            [piece_rows([*space.done, *powers_of_two(space.merge())], first, True, schema)])

    filled = store_table(documents.select("doc_id", "text").mapInArrow(fill, fields), "packed-pieces")
    group = F.shiftright("sequence_id", 32) / MERGED_PARTITIONS
    merged = filled.where("NOT complete").groupBy(F.floor(group)).applyInArrow(merge, fields)
    return filled.where("complete").unionByName(merged).drop("complete")
