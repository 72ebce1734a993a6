import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from churnlens.llm.components import components
from churnlens.llm.simhash import fingerprint, linked_sets, near_groups, near_links, roots, unite
from tests.llm.made_texts import documents, odd_texts, prose


def plain_fingerprint(text):
    w = (text or "").encode().lower().split()
    grams = [w[i:i + 3] for i in range(len(w) - 2)] or ([w] if w else [])
    hashes = [xxhash.xxh64_intdigest(b" ".join(g), 42) for g in grams]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return bits - (1 << 64) if bits >> 63 else bits


def made_codes(seed, centres, near):
    """Random codes with others around them that differ in a few bits."""
    rng = random.Random(seed)
    codes = set()
    for _ in range(centres):
        centre = rng.getrandbits(64)
        codes.add(centre)
        for _ in range(rng.randrange(near)):
            codes.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 5))))
    return np.array(sorted(codes), np.uint64)


def plain_sets(codes):
    parent = np.arange(len(codes))
    unite(parent, *np.nonzero(np.bitwise_count(codes[:, None] ^ codes[None, :]) <= 2))
    return roots(parent, np.arange(len(codes)))


def test_fingerprints_equal_plain_ones(spark):
    texts = odd_texts()
    found = documents(spark, texts).select("doc_id", fingerprint(F.col("text")).alias("f")).orderBy("doc_id").collect()
    assert [r["f"] for r in found] == [plain_fingerprint(t) for t in texts]


def test_index_finds_every_link():
    codes = made_codes(1, 150, 12)
    found, first = linked_sets(codes, np.zeros(len(codes), int), 2)
    assert (plain_sets(found) == first).all()


@pytest.mark.parametrize("most", [20_000, 30])
def test_groups_equal_a_comparison_of_all_pairs(spark, most):
    codes = made_codes(2, 120, 20)
    signed = codes.view(np.int64).tolist()
    links = near_links(spark.createDataFrame([(c,) for c in signed], "code long"), 2, most)
    found = {r["node"]: r["component"] for r in components(links).collect()}
    sets = {}
    for code, root in zip(signed, plain_sets(codes).tolist()):
        sets.setdefault(root, set()).add(found.get(code, code))
    assert all(len(x) == 1 for x in sets.values()) and len(set().union(*sets.values())) == len(sets)


def test_long_chains_and_stars_become_one_component(spark):
    chain = [(i, i + 1) for i in range(60)]
    star = [(1_000, 1_001 + i) for i in range(50)]
    links = spark.createDataFrame([*chain, *star, (5, 5)], "a long, b long")
    found = components(links).groupBy("component").count().collect()
    assert sorted(r["count"] for r in found) == [51, 61]


def test_one_row_of_each_group_stays(spark):
    text = prose(1, 300)
    rows = [(4, text), (2, text), (2, text), (None, text), (9, None), (8, ""), (None, prose(2, 80)), (5, prose(3, 80))]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("stays", F.lit("own"))
    found = near_groups(table.withColumn("fingerprint", fingerprint(F.col("text")))).collect()
    assert len(found) == len(rows)
    assert sorted((r["component_id"] for r in found if r["stays"]), key=str) == [2, 5, 8, None]
    assert near_groups(table.limit(0).withColumn("fingerprint", fingerprint(F.col("text")))).collect() == []
