import math
from collections import Counter
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from churnlens.llm.language_model import build_filter, quantised, score_texts
from tests.llm.made_texts import documents, odd_texts, prose


def plain_scores(texts, training):
    def tokens(text):
        return [*(text or "").encode().lower().split(), b""]
    counts = Counter(t for text in training for t in tokens(text))
    total, kinds = sum(counts.values()), len(counts)
    for text in texts:
        own = tokens(text)
        yield len(own), sum(t in counts for t in own), total, sum(math.log10((counts[t] + 1) / (total + kinds + 1)) for t in own)


def test_base_scores_are_exact_with_few_and_many_frequent_words(spark):
    texts = [*odd_texts(), *(prose(i, 80) for i in range(60)), prose(1, 50)]
    table = documents(spark, texts)
    for frequent in (20, 100_000):
        rows = score_texts(table, table.where("doc_id % 3 > 0"), frequent_words=frequent).orderBy("doc_id").collect()
        for row, plain in zip(rows, plain_scores(texts, [t for i, t in enumerate(texts) if i % 3]), strict=True):
            assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == plain[:3]
            assert math.isclose(row["base_score"], plain[3], rel_tol=1e-9)
            assert row["score"] >= row["base_score"] + row["n_tokens"] * math.log10(0.7) - 1e-6


def test_known_word_order_raises_the_score(spark):
    texts = [prose(i % 20, 120) for i in range(100)]
    table = documents(spark, [*texts, texts[0], " ".join(sorted(texts[0].split()))])
    rows = {r["doc_id"]: r for r in score_texts(table, table.where("doc_id < 100")).collect()}
    assert rows[100]["score"] > rows[101]["score"] + 20 and rows[100]["score"] > rows[100]["base_score"]


def test_pairs_of_rare_words_count_like_those_of_frequent_ones(spark):
    texts = [prose(i % 20, 120) for i in range(60)]
    table = documents(spark, texts)
    few, many = ([r["score"] for r in score_texts(table, table, frequent_words=n, shard_mb=mb).orderBy("doc_id").collect()]
                 for n, mb in ((5, 0.01), (100_000, 96)))
    assert np.allclose(few, many, rtol=0.05)


def test_chances_of_all_texts_add_up_to_one_at_most(spark):
    training = documents(spark, ["a b a c a b a c", "a a a", "c b", None])
    texts = [" ".join(words) for n in range(7) for words in product("abc", repeat=n)]
    for frequent in (1, 100):
        rows = score_texts(documents(spark, texts), training, frequent_words=frequent).collect()
        assert 0.4 < sum(10 ** row["score"] for row in rows) <= 1


def test_without_training_or_documents(spark):
    table = documents(spark, ["one two", None])
    assert [r["n_known"] for r in score_texts(table, table.limit(0)).collect()] == [0, 0]
    assert score_texts(table.limit(0), table).collect() == []


def test_filter_gives_quantised_counts(spark):
    rng = np.random.default_rng(2)
    keys = np.unique(rng.integers(0, 2 ** 62, 30_000))
    n = np.minimum(rng.zipf(1.7, len(keys)), 10 ** 9)
    pairs = spark.createDataFrame(list(zip(keys.tolist(), n.tolist())), "pair long, n long")
    held = build_filter(pairs, 12, 64).levels(keys)
    expected = np.array([quantised(int(x)) for x in n])
    assert (held >= expected).all() and (held == expected).mean() > 0.97
    unseen = build_filter(pairs, 12, 64).levels(rng.integers(2 ** 62, 2 ** 63, 30_000))
    assert (unseen > 0).mean() < 0.03
    sharded = build_filter(pairs, 12, 0.02)
    assert len(sharded.shards) > 1 and (sharded.levels(keys) == held).all()
    assert build_filter(pairs.where(F.lit(False)), 12, 64).levels(keys).sum() == 0
