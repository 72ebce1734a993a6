import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from churnlens.llm.packing import TokenIds, pack
from tests.llm.made_texts import documents, odd_texts, prose


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


@pytest.mark.parametrize("window,open_windows", [(64, 4), (2048, 32)])
def test_every_token_lies_in_one_piece(spark, vocabulary, window, open_windows):
    texts = [*odd_texts(), *(prose(i, i % 90) for i in range(200))]
    table = documents(spark, texts).repartition(5)
    pieces = pack(table, vocabulary, window, open_windows).toPandas()
    plain = Tokenizer.from_str(vocabulary)
    for doc, own in pieces.groupby("doc_id"):
        ids = np.array([*plain.encode(texts[doc] or "", add_special_tokens=False).ids, 1], "<u4")
        start = 0
        for p in own.sort_values("start").itertuples():
            assert p.start == start and p.doc_tokens == len(ids)
            assert bytes(p.ids) == ids[start:start + p.length].tobytes()
            start += p.length
        assert start == len(ids)
    assert pieces["doc_id"].nunique() == len(texts)
    for _, own in pieces.groupby("sequence_id"):
        own = own.sort_values("offset")
        assert (own["offset"] == own["length"].cumsum() - own["length"]).all()
        total = own["length"].sum()
        assert total <= window and total & (total - 1) == 0


def test_null_and_repeated_ids_and_no_rows(spark, vocabulary):
    table = spark.createDataFrame([(None, "one two"), (3, "one"), (3, "one"), (None, None)], "doc_id long, text string")
    assert pack(table, vocabulary).groupBy("doc_id").count().collect() and pack(table, vocabulary).agg(
        {"length": "sum"}).first()[0] == 8
    assert pack(table.limit(0), vocabulary).collect() == []


def test_each_sequence_cuts_one_document_at_most(spark, vocabulary):
    table = documents(spark, [prose(i, 20 + i % 200) for i in range(600)]).coalesce(1)
    pieces = pack(table, vocabulary, 1024, 16).toPandas()
    assert len(pieces) - 600 <= pieces["sequence_id"].nunique()


def test_ids_equal_those_of_the_tokenizer(vocabulary):
    rng, plain, own = random.Random(1), Tokenizer.from_str(vocabulary), TokenIds(vocabulary, most_words=500)
    signs = "abcdefghijklmnopqrstuvwxyzABCéÉßñΣσİıжЖ漢 \t\n0123'.,%*!?-_́Å\xa0\x00"
    for i in range(3_000):
        text = "".join(rng.choices(signs, k=rng.randrange(60))) + prose(i, 5)
        ids = np.array(plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        assert own.encode(text) == ids, text
