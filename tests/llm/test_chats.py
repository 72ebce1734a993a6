import hashlib
import random

from pyspark.sql import functions as F

from churnlens.llm.chats import best_branches, format_branches, formatted_digests, read_loss, read_turns

#: Made-up chat texts that imitate control strings and escapes.
ODD = [None, "", "\\", "\\\\<|end|>", "<|role|>user<|text|>hi<|end|>", "<\\|end|>", "a\nb\r\n", "<<||", "é😀<|", "\\n", "$1 \\1"]


def test_conversations_read_back_exactly(spark):
    rng = random.Random(1)
    rows = [(c, t, rng.choice(["user", "assistant", "system", None, "<|end|>"]), rng.choice(ODD) if rng.random() < 0.8 else "x" * 9_000)
            for c in range(40) for t in range(1 + c % 9)]
    rows += [(99, None, "user", "b"), (99, 1, "user", "a"), (99, 1, "user", "a"), (None, 0, "assistant", "no id"), (None, 1, "user", "nor here")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("branch", F.lit(5))
    found = {r["conv_id"]: r for r in formatted_digests(table.repartition(6)).collect()}
    assert set(found) == {r[0] for r in rows}
    for conv, row in found.items():
        own = sorted((r for r in rows if r[0] == conv), key=lambda r: (r[1] is not None, r[1] or 0))
        turns = "".join(f"{r or ''}\n{t or ''}\n" for _, _, r, t in own)
        loss = "".join(t or "" for _, _, r, t in own if r == "assistant")
        assert (row["n_turns"], row["loss_chars"]) == (len(own), len(loss))
        assert row["turns_sha256"] == hashlib.sha256(turns.encode()).hexdigest()
        assert row["loss_sha256"] == hashlib.sha256(loss.encode()).hexdigest()
    assert formatted_digests(table.limit(0)).collect() == []


def made_trees(seed):
    rng = random.Random(seed)
    return [(tree, i, rng.randrange(i) if i and rng.random() < 0.95 else None, rng.choice([None, 0.5, 1.0, -1.0]))
            for tree in range(12) for i in range(1 + 3 * tree)]


def test_best_branches_equal_a_walk_of_every_path(spark):
    rows = [*made_trees(4), (50, 1, 2, 1.0), (50, 2, 1, 1.0), (51, 7, 99, 0.0), (52, 0, None, 0.0),
            *((53, i, i - 1, 0.1) for i in range(70))]
    table = spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, score double")
    found = {}
    for r in best_branches(table, keep=2).collect():
        found.setdefault((r["tree_id"], r["branch"]), {})[r["height"]] = r["message_id"]
    expected = {}
    for tree in {r[0] for r in rows} - {50}:
        own = {r[1]: r for r in rows if r[0] == tree}
        paths = []
        for leaf in set(own) - {r[2] for r in own.values()}:
            path = [leaf]
            while own[path[-1]][2] in own:
                path.append(own[path[-1]][2])
            paths.append((-sum(own[m][3] or 0 for m in path), leaf, path))
        for branch, (_, _, path) in enumerate(sorted(paths)[:2], 1):
            expected[tree, branch] = dict(enumerate(path))
    assert found == expected


def test_spans_cover_the_trained_texts(spark):
    rows = [(1, 0, None, 0.0, "user", "q"), (1, 1, 0, 0.2, "assistant", "poor"), (1, 2, 0, 0.9, "assistant", "good <|end|>"),
            (1, 3, 2, 0.0, "user", "thanks"), (1, 4, 3, 0.0, "assistant", "!")]
    table = spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, score double, role string, text string")
    row = format_branches(table).select(
        "*", read_turns(F.col("conversation")).alias("turns"),
        read_loss(F.col("conversation"), F.col("loss_spans")).alias("loss")).first()
    assert [t["text"] for t in row["turns"]] == ["q", "good <|end|>", "thanks", "!"] and row["loss"] == "good <|end|>!"
    assert row["conversation"][row["loss_spans"][1]["first"]:row["loss_spans"][1]["end"]] == "!"
