import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from churnlens.llm import alignment
from churnlens.llm.alignment import add_support, align
from tests.llm.made_texts import documents, odd_texts, prose


def folder(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def files():
    with open(folder("byte_bpe_50k.tiktoken")) as ranks, open(folder("piece_bpe_32k.model"), "rb") as pieces:
        return ranks.read(), pieces.read()


def plain_alignment(texts):
    """Groups and links of whole texts, one token at a time, and their support."""
    first = Tokenizer.from_file(folder("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=folder("piece_bpe_32k.model"))
    table, spare = {}, 0x100
    for b in range(256):  # the printable stand-in of each byte
        if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255:
            table[chr(b)] = b
        else:
            table[chr(spare)], spare = b, spare + 1

    def second_bytes(i):
        piece = second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()

    rows, held = [], Counter()
    for text in texts:
        whole = (" " + text).encode() if text else b""
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes = [bytes(table[c] for c in first.id_to_token(i)) for i in a]
        b_bytes = [second_bytes(i) for i in b]
        if b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            a, b, a_bytes, b_bytes = [], [], [], []

        def ends(parts):
            at, found = 0, []
            for part in parts:
                at += len(part)
                found.append(at)
            return found

        ends_a, ends_b = ends(a_bytes), ends(b_bytes)
        cuts = sorted(set(ends_a) & set(ends_b))
        groups, start = [], 0
        for cut in cuts:
            groups.append(([i for i, e in zip(a, ends_a) if start < e <= cut], [i for i, e in zip(b, ends_b) if start < e <= cut]))
            start = cut
        links = Counter((x, y) for own, other in groups for x in own for y in other)
        held.update(links.keys())
        rows.append((len(a), len(b), groups, links))
    best = Counter()
    for (a, _), n in held.items():
        best[a] = max(best[a], n)
    return [(n_a, n_b, len(groups), sum(links.values()),
             ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups),
             sum(n for pair, n in links.items() if held[pair] == best[pair[0]]),
             sum(n * held[pair] for pair, n in links.items())) for n_a, n_b, groups, links in rows]


#: Made up: white space of many kinds, a stand-in for a space, and strings of special tokens.
ODD = ["two  spaces   here ", "\n new\n  line\t tab", "a▁b", "<s> </s><unk> <0x41> <|endoftext|>", " ", "   ", "　wide  hard",
       "nul\x00 byte", "emoji \U0001F600\U0001F600 漢字仮名", "it's we'll 12345 1,000.50", "don 't \x1c x"]


def test_equals_plain_alignment_of_whole_texts(spark, files):
    short = [t for t in odd_texts() if not t or len(t) < 10_000]
    texts = [*short, *ODD, *(prose(i % 150, i % 60) for i in range(300))]
    found = add_support(align(documents(spark, texts).repartition(7), *files)).toPandas().set_index("doc_id")
    for i, want in enumerate(plain_alignment(texts)):
        row = found.loc[i]
        assert (row.n_a, row.n_b, row.n_groups, row.n_links, row.groups, row.n_best, row.count_sum) == want, texts[i]


def test_many_short_runs_and_blocks_change_nothing(spark, files, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK", 3)
    rng = np.random.default_rng(1)
    runs = [np.unique(rng.integers(0, 60, 25)) for _ in range(9)] + [np.array([7])]
    want = Counter(x for run in runs for x in run.tolist())
    stored = [alignment.blocks_of(run, np.ones(len(run), np.int64)) for run in runs]
    pairs, held = map(np.concatenate, zip(*alignment.merge_runs([alignment.read_blocks(s) for s in stored])))
    assert dict(zip(pairs.tolist(), held.tolist())) == want and (np.diff(pairs) > 0).all()
    table = documents(spark, [prose(i, 20) for i in range(200)]).repartition(12)
    whole = sorted(add_support(align(table, *files)).select("doc_id", "n_best", "count_sum").collect())
    monkeypatch.setattr(alignment, "FAN", 2)  # several passes
    assert sorted(add_support(align(table, *files)).select("doc_id", "n_best", "count_sum").collect()) == whole


def test_null_and_repeated_ids_and_no_rows(spark, files):
    table = spark.createDataFrame([(None, "one two"), (3, "one"), (3, "one"), (None, None)], "doc_id long, text string")
    found = add_support(align(table, *files))
    assert sorted((r.doc_id or 0, r.n_a, r.count_sum) for r in found.collect()) == [(0, 0, 0), (0, 2, 4), (3, 1, 3), (3, 1, 3)]
    assert add_support(align(table.limit(0), *files)).collect() == []


def test_counts_reach_every_text_when_parts_stay_apart(spark, files):
    texts = [prose(i, 20) for i in range(60)]
    setting = "spark.sql.adaptive.coalescePartitions.enabled"  # small tables would otherwise end up in one partition
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        found = add_support(align(documents(spark, texts).repartition(5), *files)).toPandas().set_index("doc_id")
    finally:
        spark.conf.set(setting, before)
    assert [(found.loc[i].n_best, found.loc[i].count_sum) for i in range(60)] == [w[5:] for w in plain_alignment(texts)]
