import random

from churnlens.llm.shingle_join import VECTOR, shared_runs, similar_texts


def plain_groups(rows):
    """Every pair of documents compared, links followed to the end."""
    sets = []
    for _, text, _ in rows:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\v", " ").split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and group[i] != group[j] and 100 * len(a & b) >= 80 * len(a | b):
                old = group[i]
                group = [group[j] if g == old else g for g in group]
    first = {}
    for g, (doc_id, *_) in zip(group, rows):
        if doc_id is not None:
            first[g] = min(doc_id, first.get(g, doc_id))
    return [(doc_id, len(s), first.get(g)) for g, s, (doc_id, *_) in zip(group, sets, rows)]


def made_rows(seed):
    """Made-up texts: copies with a few changed words, around the limit, and passages that many texts share."""
    pick = random.Random(seed)
    word = lambda: f"w{pick.randrange(5_000)}"
    passage = [word() for _ in range(60)]
    texts = []
    for size in (6, 12, 40, 100, 300):
        for _ in range(4):
            base = [word() for _ in range(size)]
            for _ in range(12):
                copy = list(base)
                for _ in range(pick.randrange(max(2, size // 20))):
                    copy[pick.randrange(size)] = word()
                texts.append(" ".join(copy))
    texts += [" ".join([word() for _ in range(pick.randrange(5, 30))] + passage) for _ in range(40)]
    texts += [None, "", " \n", "One", "one", "one two three four", "One two\tthree  four", "a b c d e", "É b c d e", "é b c d e",
              "same " * 3_000, "same " * 4]
    pick.shuffle(texts)
    return [(i, text, "x") for i, text in enumerate(texts)] + [(None, texts[0], None), (None, "alone here", None), (3, "again", "y")]


def test_equals_comparing_all_pairs(spark):
    rows = made_rows(5)
    found = similar_texts(spark.createDataFrame(rows, "doc_id long, text string, n_shingles string").repartition(5))
    key = lambda row: tuple(-1 if x is None else x for x in row)
    want = sorted(plain_groups(rows), key=key)
    assert 50 < len({group for *_, group in want}) < len(rows) - 100
    assert sorted(map(tuple, found.collect()), key=key) == want


def test_no_rows(spark):
    assert similar_texts(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_one_row_for_each_end_of_a_run(spark):
    pick = random.Random(3)
    sets = {0: set(range(100)), 1: set(range(100)), 2: {*range(40), *range(60, 100), 200}, 3: {7}, 4: {200, 300}, 5: {300}, 6: {400}}
    sets |= {i: set(pick.sample(range(500, 540), 25)) for i in range(10, 20)}
    groups = {i: 10 if i in (10, 11, 12) else i for i in sets}
    rows = spark.createDataFrame([(token, i, groups[i], 100, 1, *[0] * VECTOR) for i, found in sets.items() for token in found],
                                 "token long, id long, component long, n_shingles long, least int, "
                                 + ", ".join(f"bits{i} long" for i in range(VECTOR)))
    found = [(r["a"], r["b"], r["shared"]) for r in shared_runs(rows, 80).collect()]
    totals = {}
    for a, b, shared in found:
        totals[a, b] = totals.get((a, b), 0) + shared
    assert totals == {(a, b): len(sets[a] & sets[b]) for a in sets for b in sets if a < b and groups[a] != groups[b] and sets[a] & sets[b]}
    assert sum(pair[:2] == (0, 1) for pair in found) <= 2
