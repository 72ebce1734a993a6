import pytest

from churnlens.llm.decontaminate import contamination
from churnlens.llm.text import words
from tests.llm.made_texts import documents, odd_texts, prose

ITEMS = [(1, prose(31, 40)), (2, prose(32, 10)), (3, "tiny Item"), (4, None), (5, ""), (6, prose(31, 40)), (7, "solo"),
         (None, prose(33, 20)), (10, "to be to be to be to be to be to be to be")]


def plain(text, window):
    w, hits, items = words((text or "").encode()), set(), set()
    for item, of in ITEMS:
        x = words((of or "").encode())
        if not x:
            continue
        size = min(window, len(x))
        for i in range(len(x) - size + 1):
            for j in range(len(w) - size + 1):
                if w[j:j + size] == x[i:i + size]:
                    hits.update(range(j, j + size))
                    items.update([str(item)] if item is not None else [])
    return len(w), sorted(hits), sorted(items)


@pytest.mark.parametrize("block", [200_000, 20])
def test_hits_equal_those_of_a_plain_search(spark, block):
    shared, texts = prose(31, 40), [t for t in odd_texts() if not t or len(t) < 10_000]
    texts += [prose(1, 30) + shared + prose(2, 5), shared[20:], shared.upper(), prose(32, 10), prose(32, 9), "a tiny item",
              "tiny items", "solo", prose(33, 20), "so to be to be to be to be to be or not", "be to be to be to be to be to"]
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = contamination(documents(spark, texts), benchmark, block_windows=block).orderBy("doc_id").collect()
    assert [tuple(r["found"]) for r in found] == [plain(t, 10) for t in texts]
    assert found[0]["lang"] == "en"


def test_without_items_nothing_is_hit(spark):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    found = contamination(documents(spark, ["one two", None]), benchmark).collect()
    assert [r["found"]["hit_words"] for r in found] == [[], []]
    assert contamination(documents(spark, []), benchmark).collect() == []
