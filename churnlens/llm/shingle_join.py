"""Link documents that share most of their word shingles, and group what is linked.

Each document's distinct shingles are put in one global order, rare ones first.
Two documents that are similar enough must share shingles near the start of
that order, in their prefixes. A prefix that is longer by some shingles must share
as many more, so each document gets the prefix with the least estimated cost:
long ones where frequent shingles would bring many partners that fail.

Dense groups do not give all their pairs. Documents are first linked to one of
those with the same prefix shingle; only pairs that are still in different
groups, and that bounds on their sizes and bit vectors leave open, are joined.
A second bit vector, which grows with the document, then settles most pairs of
long documents before any whole set is fetched.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from churnlens.llm.components import components
from churnlens.llm.simhash import roots, unite
from churnlens.session import store_table

#: Words in a shingle.
WORDS = 5
#: Counters of shingles, as bits of their hashes, and slices in which they are added up.
COUNTERS, SLICES = 22, 64
#: Sketches that are added up at once.
FAN = 64
#: Most shingles by which a prefix is made longer, and joined rows that cost as much as one comparison of two documents.
LONGER, COMPARISON = 8, 16
#: 64-bit words in a document's short bit vector, and least bits for each shingle in its long one.
VECTOR, SPREAD = 8, 2
#: Places of the filters, as bits of a hash.
FILTER = 26
#: Rounds in which documents are linked to one document for each prefix shingle.
STARS = 1
#: Links of which a task finds the connected nodes at once.
LINKS = 1_000_000
#: Longest words, in bytes, that are hashed through a random number for each place and byte.
SHORT = 64

NUMBERS = np.array([xxhash.xxh64_intdigest(bytes([b]), i) for i in range(SHORT) for b in range(256)], np.uint64)
FACTORS = np.array([xxhash.xxh64_intdigest(b"", i) | 1 for i in range(WORDS)], np.uint64)
#: Lower-cases A-Z and turns all white space into spaces.
PLAIN = bytes(0x20 if 9 <= b <= 13 else b for b in bytes(range(256)).lower())


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word between white space, with A-Z lower-cased."""
    text = b" %b " % text.translate(PLAIN)
    signs = np.frombuffer(text, np.uint8)
    inside = signs != 0x20
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    ends = np.cumsum(lengths)
    place = np.arange(ends[-1]) - np.repeat(ends - lengths, lengths)
    found = np.add.reduceat(NUMBERS[np.minimum(place, SHORT - 1) << 8 | signs[inside]], ends - lengths)
    for i in np.flatnonzero(lengths > SHORT):
        found[i] = xxhash.xxh64_intdigest(text[starts[i]:starts[i] + lengths[i]])
    return found


def shingles(text: bytes | None) -> np.ndarray:
    """The sorted 64-bit hashes of a text's distinct shingles; a shorter text is one shingle."""
    words = word_hashes(text or b"")
    if len(words) < WORDS:
        return np.array([xxhash.xxh64_intdigest(words.tobytes())] if len(words) else [], np.uint64)
    mixed = sum(words[i:len(words) - WORDS + 1 + i] * FACTORS[i] for i in range(WORDS))
    found = np.sort((mixed ^ mixed >> np.uint64(32)) * FACTORS[0])
    return found[np.r_[True, found[1:] != found[:-1]]]


def set_key(found: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(found.tobytes())


def per_set(documents: DataFrame, fields: str, make: Callable[[list[np.ndarray]], list[pa.Array]]) -> DataFrame:
    """``doc_id`` and columns made from the shingles of each batch of texts."""
    rows = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    schema = StructType([*rows.select("doc_id").schema.fields, *StructType.fromDDL(fields).fields])
    kind = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                columns = make([shingles(text.as_py()) for text in part["text"]])
                yield pa.RecordBatch.from_arrays([part["doc_id"], *columns], schema=kind)

    return rows.mapInArrow(run, schema)


def lists(values: list[np.ndarray]) -> pa.Array:
    """Arrays of unsigned numbers as one column of lists of longs."""
    ends = np.cumsum([0, *map(len, values)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([*values, np.zeros(0, np.uint64)]).view(np.int64))


def shingle_counts(documents: DataFrame) -> np.ndarray:
    """How many shingles of all documents fall on each counter."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, waiting, size = np.zeros(1 << COUNTERS, np.int64), [], 0

        def add() -> None:
            found = np.concatenate([*waiting, np.zeros(0, np.uint64)]) >> np.uint64(64 - COUNTERS)
            np.add(counts, np.bincount(found.astype(np.int64), minlength=len(counts)), out=counts)

        for batch in batches:
            for text in batch["text"]:
                waiting.append(shingles(text.as_py()))
                size += len(waiting[-1])
                if size > 1 << COUNTERS:
                    add()
                    waiting, size = [], 0
        add()
        slices = [zstandard.compress(part.tobytes()) for part in np.split(counts, SLICES)]
        yield pa.RecordBatch.from_arrays([pa.array(range(SLICES), pa.int32()), pa.array(slices)], ["slice", "counts"])

    def add_up(table: pa.Table) -> pa.Table:
        total = np.zeros((1 << COUNTERS) // SLICES, np.int64)
        for counts in table["counts"]:
            total += np.frombuffer(zstandard.decompress(counts.as_py()), np.int64)
        return pa.table({"task": table["task"][:1], "slice": table["slice"][:1], "counts": [zstandard.compress(total.tobytes())]})

    texts = documents.select(F.col("text").cast("binary").alias("text"))
    sketches = store_table(texts.mapInArrow(count, "slice int, counts binary").withColumn("task", F.spark_partition_id()),
                           "shingle-counts")
    groups = 2
    while groups > 1:
        groups = -(-sketches.select("task").distinct().count() // FAN)
        sketches = store_table(sketches.withColumn("task", F.col("task") % max(groups, 1)).groupBy("task", "slice").applyInArrow(
            add_up, "task int, slice int, counts binary"), "shingle-counts")
    found = np.zeros((SLICES, (1 << COUNTERS) // SLICES), np.int64)
    for row in sketches.collect():  # one row for each slice
        found[row["slice"]] = np.frombuffer(zstandard.decompress(row["counts"]), np.int64)
    return found.ravel()


def prefix_length(size: int, similarity: int) -> int:
    """Shingles that a set may lack in another that is similar enough."""
    return size - -(-similarity * size // 100)


def adaptive_prefix(found: np.ndarray, levels: np.ndarray, partners: np.ndarray, similarity: int) -> tuple[np.ndarray, int]:
    """A set's first shingles in the global order, and how many of them a similar set with as long a prefix must share."""
    level = levels[found >> np.uint64(64 - COUNTERS)]
    order = np.argsort(level, kind="stable")
    short = prefix_length(len(found), similarity)
    shared = np.arange(1, min(LONGER, len(found) - short) + 1)
    joined = np.cumsum(partners[level[order[:short + len(shared)]]])[short:]
    best = int(np.argmin(joined + joined / shared * COMPARISON + shared)) + 1
    return found[order[:short + best]], best


def parity(found: np.ndarray, places: int) -> np.ndarray:
    """A bit vector, as bytes, of the places on which an odd number of shingles falls; ``places`` is a power of two."""
    return np.packbits(np.bincount((found & np.uint64(places - 1)).astype(np.int64), minlength=places) & 1)


def long_parity(found: np.ndarray) -> bytes:
    return parity(found, max(64 * VECTOR, 1 << (SPREAD * len(found)).bit_length())).tobytes()


def bits_apart(a: bytes, b: bytes) -> int:
    """In how many places two bit vectors differ; the longer one is first folded to the length of the other."""
    size = min(len(a), len(b))
    x, y = (np.bitwise_xor.reduce(np.frombuffer(v, np.uint64).reshape(-1, size // 8), axis=0) for v in (a, b))
    return int(np.bitwise_count(x ^ y).sum())


def with_prefixes(documents: DataFrame, similarity: int) -> DataFrame:
    """Each document's number of shingles, the key of their set, its prefix and its bit vectors."""
    counts = shingle_counts(documents)
    levels = np.round(4 * np.log2(counts + 1)).astype(np.uint8)
    partners = np.maximum(2 ** (np.arange(256) / 4) - 1 - counts.mean(), 0)  # what a counter holds beyond chance
    shared = documents.sparkSession.sparkContext.broadcast(levels)  # one byte for each counter, whatever the corpus

    def make(sets: list[np.ndarray]) -> list[pa.Array]:
        found = [adaptive_prefix(x, shared.value, partners, similarity) if len(x) else (x, 0) for x in sets]
        return [pa.array([set_key(x) for x in sets]), pa.array([len(x) for x in sets], pa.int64()),
                pa.array([least for _, least in found], pa.int32()), lists([prefix for prefix, _ in found]),
                lists([parity(x, 64 * VECTOR).view(np.uint64) for x in sets]), pa.array(map(long_parity, sets), pa.binary())]

    return per_set(documents, "key binary, n_shingles long, least int, prefix array<long>, bits array<long>, long_bits binary", make)


def place_filter(rows: DataFrame, place: Column) -> np.ndarray:
    """A bitmap of 8 MB at most of the places that rows have, to leave out others before a join."""
    place = place.bitwiseAND((1 << FILTER) - 1) + 1
    maps = rows.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bits = np.zeros(1 << FILTER >> 3, np.uint8)
    for row in maps.collect():
        part = np.frombuffer(row["bits"], np.uint8)
        bits[(row["bucket"] - 1) * len(part):][:len(part)] = part
    return bits


def in_filter(places: np.ndarray, bits: np.ndarray) -> np.ndarray:
    places = places & (1 << FILTER) - 1
    return (bits[places >> 3] >> (places & 7) & 1).astype(bool)


def whole_sets(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """``id`` and all ``shingles`` of the sets in ``wanted`` (columns ``id`` and ``key``)."""
    first = F.conv(F.hex(F.substring("key", 1, 4)), 16, 10).cast("long")
    known = documents.sparkSession.sparkContext.broadcast(place_filter(wanted, first))

    def make(sets: list[np.ndarray]) -> list[pa.Array]:
        keys = [set_key(x) for x in sets]
        keep = in_filter(np.array([int.from_bytes(key[:4]) for key in keys]), known.value)
        return [pa.array([key if kept else None for key, kept in zip(keys, keep)], pa.binary()),
                lists([x if kept else x[:0] for x, kept in zip(sets, keep)])]

    found = per_set(documents, "key binary, shingles array<long>", make).where("key is not null").drop("doc_id")
    return found.join(wanted, "key").dropDuplicates(["key"]).select("id", "shingles")


def repeated_tokens(sets: DataFrame) -> DataFrame:
    """``token`` and ``id`` of the prefix shingles that more than one set has."""
    tokens = sets.select(F.explode("prefix").alias("token"))
    repeated = store_table(tokens.groupBy("token").count().where("count > 1").select("token"), "repeated-shingles")
    known = sets.sparkSession.sparkContext.broadcast(place_filter(repeated, F.col("token")))

    def may_repeat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch["prefix"].flatten().to_numpy()
            ids = np.repeat(batch["id"].to_numpy(), batch["prefix"].value_lengths().to_numpy())
            kept = in_filter(tokens, known.value)
            yield pa.RecordBatch.from_arrays([pa.array(tokens[kept]), pa.array(ids[kept])], ["token", "id"])

    return sets.select("id", "prefix").mapInArrow(may_repeat, "token long, id long").join(repeated, "token")


def may_link(similarity: int) -> Column:
    """Whether the sizes and bit vectors of rows a and b allow them to be similar enough.

    A bit vector holds for each of its places whether an odd number of shingles falls
    there, so two sets differ in at least as many shingles as their vectors in bits.
    """
    a, b = F.col("a.n_shingles"), F.col("b.n_shingles")
    apart = sum(F.bit_count(F.col(f"a.bits{i}").bitwiseXOR(F.col(f"b.bits{i}"))) for i in range(VECTOR))
    return (100 * F.least(a, b) >= similarity * F.greatest(a, b)) & (apart * (100 + similarity) <= (a + b) * (100 - similarity))


def left_open(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """Those of the pairs ``a``, ``b`` that the long bit vectors of their sets allow to be similar enough."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = np.array([bits_apart(a.as_py(), b.as_py()) for a, b in zip(batch["of_a"], batch["of_b"])], np.int64)
            kept = pa.array(apart * (100 + similarity) <= batch["size"].to_numpy() * (100 - similarity))
            yield batch.select(["a", "b"]).filter(kept)

    vectors = sets.select("id", "n_shingles", "long_bits")
    both = pairs.join(vectors.toDF("a", "n_a", "of_a"), "a").join(vectors.toDF("b", "n_b", "of_b"), "b")
    return both.select("a", "b", (F.col("n_a") + F.col("n_b")).alias("size"), "of_a", "of_b").mapInArrow(keep, "a long, b long")


def verified(pairs: DataFrame, documents: DataFrame, known: DataFrame, similarity: int) -> DataFrame:
    """Those of the pairs ``a``, ``b`` whose whole sets are similar enough. ``known`` holds each set's id, key and vectors."""
    pairs = store_table(left_open(pairs, known, similarity), "shingle-pairs")
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = store_table(whole_sets(documents, known.select("id", "key").join(ids, "id")), "whole-shingle-sets")
    both = pairs.join(sets.toDF("a", "of_a"), "a").join(sets.toDF("b", "of_b"), "b").withColumn(
        "same", F.size(F.array_intersect("of_a", "of_b")))
    return both.where(100 * F.col("same") >= similarity * (F.size("of_a") + F.size("of_b") - F.col("same"))).select("a", "b")


def contracted(links: DataFrame) -> DataFrame:
    """Fewer ``links`` between numbers that connect the same nodes.

    Tasks that see many links of one component replace them by a star, so that
    finding the groups needs few passes.
    """

    def stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def connect() -> pa.RecordBatch:
            nodes, ends = np.unique(np.hstack(waiting), return_inverse=True)
            parent = np.arange(len(nodes))
            unite(parent, *ends.reshape(2, -1))
            first = nodes[roots(parent, np.arange(len(nodes)))]
            return pa.RecordBatch.from_arrays([pa.array(nodes[first != nodes]), pa.array(first[first != nodes])], ["a", "b"])

        for batch in batches:
            waiting.append(np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]))
            size += len(batch)
            if size >= LINKS:
                yield connect()
                waiting, size = [], 0
        if size:
            yield connect()

    return links.select("a", "b").repartition("a").mapInArrow(stars, "a long, b long")


def in_groups(shared: DataFrame, links: DataFrame) -> DataFrame:
    """The prefix shingles that documents of different groups share, with the ``component`` of each row."""
    groups = components(contracted(links)).withColumnRenamed("node", "id")
    rows = shared.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    spread = rows.groupBy("token").agg(F.min("component").alias("least_group"), F.max("component").alias("last_group"))
    return store_table(rows.join(spread.where("least_group < last_group").select("token"), "token"), "shared-shingles")


def shared_runs(rows: DataFrame, similarity: int) -> DataFrame:
    """Pairs ``a``, ``b`` of different groups with a common prefix shingle that may be similar enough.

    Each set's shingles stand in one order, by how many sets have them, so those
    that two sets share form runs. A pair gets a row where a run begins or ends,
    not one for each shingle; its values of ``shared`` add up to their number."""
    # Of each shingle's rows, those of its largest group need not be compared with each other.
    sizes = rows.groupBy("token", "component").count()
    largest = sizes.groupBy("token").agg(F.max_by("component", F.struct("count", "component")).alias("largest"), F.sum("count").alias("sets"))
    in_order = Window.partitionBy("id").orderBy("sets", "token")
    rows = rows.join(largest, "token").withColumns({
        "before": F.lag("token").over(in_order), "after": F.lead("token").over(in_order), "place": F.row_number().over(in_order)})
    a, b = rows.where("component <> largest").alias("a"), rows.alias("b")
    once = (F.col("b.component") == F.col("b.largest")) | (F.col("a.id") < F.col("b.id"))
    begins, ends = (~F.coalesce(F.col(f"a.{c}") == F.col(f"b.{c}"), F.lit(False)) for c in ("before", "after"))
    place = F.when(F.col("a.id") < F.col("b.id"), F.col("a.place")).otherwise(F.col("b.place"))
    return a.join(b, (F.col("a.token") == F.col("b.token")) & (F.col("a.component") != F.col("b.component"))
                  & once & (begins | ends) & may_link(similarity)).select(
        F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b"), F.least("a.least", "b.least").alias("least"),
        (F.when(ends, place + 1).otherwise(0) - F.when(begins, place).otherwise(0)).alias("shared"))


def linked_sets(shared: DataFrame, verify: Callable[[DataFrame], DataFrame], similarity: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all sets that are similar enough, directly or through others.

    ``verify`` keeps the pairs whose whole sets are.
    """
    links = shared.select(F.col("id").alias("a"), F.col("id").alias("b")).limit(0)
    rows = shared.withColumn("component", F.col("id"))
    for i in range(STARS):
        names = [c for c in rows.columns if c != "token"]
        first = rows.groupBy("token").agg(F.min(F.struct(F.xxhash64(F.lit(i), "id").alias("place"), *names)).alias("a"))
        stars = first.join(rows.select("token", F.struct(*names).alias("b")), "token").where(
            (F.col("a.component") != F.col("b.component")) & may_link(similarity))
        found = verify(stars.select("a.id", "b.id").toDF("a", "b").distinct())
        links = store_table(links.union(found), "shingle-links")
        rows = in_groups(shared, links)
    pairs = shared_runs(rows, similarity).groupBy("a", "b").agg(F.sum("shared").alias("shared"), F.min("least").alias("least"))
    return links.union(verify(pairs.where("shared >= least").select("a", "b")))


def similar_texts(documents: DataFrame, similarity: int = 80) -> DataFrame:
    """Group documents whose sets of five-word shingles have a Jaccard similarity of at least ``similarity`` percent.

    Returns ``doc_id``, ``n_shingles`` (distinct ones) and ``component_id``, the
    smallest ``doc_id`` that links reach, itself included; other columns are dropped.
    Words stand between white space, with A-Z lower-cased. A text of fewer words
    is one shingle; null texts and texts without words are linked with nothing.
    Rows with a null or repeated ``doc_id`` count as documents of their own; a
    ``component_id`` is null only where all ids of its group are.
    """
    rows = store_table(with_prefixes(documents, similarity), "shingle-prefixes")
    sets = store_table(rows.where("n_shingles > 0").drop("doc_id").dropDuplicates(["key"])
                       .withColumn("id", F.monotonically_increasing_id()), "shingle-sets")
    facts = sets.select("id", "n_shingles", "least", *(F.col("bits")[i].alias(f"bits{i}") for i in range(VECTOR)))
    shared = store_table(repeated_tokens(sets).join(facts, "id"), "shared-shingles")
    links = linked_sets(shared, lambda pairs: verified(pairs, documents, sets, similarity), similarity)
    groups = components(contracted(links)).withColumnRenamed("node", "id")
    of_key = store_table(sets.select("id", "key").join(groups, "id", "left").select(
        "key", F.coalesce("component", "id").alias("component")), "shingle-groups")
    first = (rows.groupBy("key").agg(F.min("doc_id").alias("doc_id")).join(of_key, "key")
             .groupBy("component").agg(F.min("doc_id").alias("component_id")))
    of_key = of_key.join(first, "component").select("key", "component_id")
    return rows.join(of_key, "key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
