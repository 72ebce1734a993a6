"""Benchmark passages inside documents, by a prefix-filtered set join.

The sets are the windows of ``window`` consecutive words of each benchmark
item (the whole item, where it is shorter), seen as sets of shingles of up to
three words. A document can only contain a window if it holds the window's
necessary prefix; for full containment that is one shingle, and the rarest one
makes the fewest candidates. The shingle's place in the window then bounds
where the window must start and end inside the document, and the words there
are compared exactly.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from churnlens.llm.text import per_text, words
from churnlens.session import store_table

SHINGLE = 3
FOUND = StructType([StructField("n_words", LongType()), StructField("hit_words", ArrayType(LongType())),
                    StructField("item_ids", ArrayType(StringType()))])


def item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """One row for each distinct window: its words, the ids of its items, and its rarest shingle with its place.

    Rarity is the number of windows that hold a shingle, over the whole
    benchmark; equal counts go by the shingle's text.
    """
    fields = StructType([StructField("windows", ArrayType(ArrayType(StringType())))])

    def make():
        def one(text):
            w = [x.decode() for x in words(text)]
            return ([w[i:i + window] for i in range(max(1, len(w) - window + 1))] if w else [],)
        return one

    cut = benchmark.select(
        F.col("item_id").cast("string").alias("item_id"), per_text(make, fields, F.col("text")).alias("cut"))
    each = (cut.select("item_id", F.explode("cut.windows").alias("window"))
            .groupBy("window").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids")))
    size = F.least(F.lit(SHINGLE), F.size("window"))
    shingles = each.select("window", "item_ids", F.posexplode(F.transform(
        F.sequence(F.lit(1), F.size("window") - size + 1),
        lambda i: F.array_join(F.slice("window", i, size), " "))).alias("place", "shingle"))
    rarity = shingles.groupBy("shingle").agg(F.count("*").alias("held_by"))
    rarest = F.min(F.struct("held_by", "shingle", "place")).alias("first")
    return (shingles.join(rarity, "shingle").groupBy("window").agg(rarest, F.first("item_ids").alias("item_ids"))
            .select("window", "item_ids", "first.shingle", "first.place"))


def find_windows(documents: DataFrame, block: list, into: str) -> DataFrame:
    """Add to the struct column ``into`` what the windows of ``block`` hit in each text."""
    session = documents.sparkSession
    index: dict[int, dict] = defaultdict(lambda: defaultdict(list))
    for row in block:
        window = tuple(w.encode() for w in row["window"])
        shingle = tuple(row["shingle"].encode().split(b" "))
        index[len(shingle)][shingle].append((row["place"], window, row["item_ids"]))
    shared = session.sparkContext.broadcast({n: dict(x) for n, x in index.items()})

    def make():
        by_size = shared.value

        def one(text):
            w = words(text)
            hits, items = set(), set()
            for n, prefixes in by_size.items():
                held = list(zip(*(w[i:] for i in range(n))))
                if prefixes.keys().isdisjoint(held):
                    continue
                for at, shingle in enumerate(held):
                    for place, window, ids in prefixes.get(shingle, ()):
                        start, end = at - place, at - place + len(window)
                        if start >= 0 and end <= len(w) and tuple(w[start:end]) == window:
                            hits.update(range(start, end))
                            items.update(ids)
            return len(w), sorted(hits), sorted(items)
        return one

    return documents.withColumn(into, per_text(make, FOUND, F.col("text")))


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = 10,
                  block_windows: int = 200_000) -> DataFrame:
    """Add ``found`` to every document: its word count, the places of hit words, and the ids of the items hit.

    Windows are broadcast in blocks of at most ``block_windows``, which bounds
    each worker's index however large the benchmark is; every block meets all
    documents. With several blocks the documents are stored once, and of each
    further block only its hits.
    Null and empty texts have no words. Repeated documents each
    get their own result, copies of items count under each of their ids, and
    items with a null id hit words without adding an id, and items without
    words are left out. An input column named
    ``found`` is replaced; all others are kept.
    """
    windows = store_table(item_windows(benchmark, window), "item-windows")
    blocks = -(-windows.count() // block_windows) or 1
    if blocks == 1:
        return find_windows(documents, windows.collect(), "found")

    def block(i: int) -> list:
        return windows.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == i).collect()

    numbered = documents.withColumn("_row", F.monotonically_increasing_id())
    rows = store_table(find_windows(numbered, block(0), "found"), "scanned-documents")
    hits = [store_table(find_windows(rows.select("_row", "text"), block(i), "hits").where("size(hits.hit_words) > 0")
                        .select("_row", "hits"), "window-hits") for i in range(1, blocks)]
    more = reduce(DataFrame.union, hits).groupBy("_row").agg(F.collect_list("hits").alias("_more"))

    def merged(field: str) -> Column:
        others = F.flatten(F.coalesce(F.col("_more")[field], F.array()))
        return F.array_sort(F.array_distinct(F.concat(F.col("found")[field], others))).alias(field)

    return rows.join(more, "_row", "left").withColumn("found", F.struct(
        F.col("found.n_words").alias("n_words"), merged("hit_words"), merged("item_ids"))).drop("_row", "_more")
