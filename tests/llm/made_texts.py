"""Rows for the operators' tests. All texts are made up, odd ones included."""

import random

SYLLABLES = ["ka", "mo", "ri", "té", "lu", "ß", "on", "zi", "ab", "qu"]


def prose(seed: int, n: int, vocabulary: int = 400) -> str:
    """``n`` made-up words with upper case, points and line ends between them."""
    rng = random.Random(seed)
    names = ["".join(random.Random(i).choices(SYLLABLES, k=3)) for i in range(vocabulary)]
    picked = [names[min(int(rng.expovariate(8 / vocabulary)), vocabulary - 1)] for _ in range(n)]
    return "".join((w.capitalize() if rng.random() < 0.1 else w) + rng.choice([" ", " ", " ", ". ", ",\n", "\t"])
                   for w in picked)


def odd_texts() -> list:
    """Null, empty, blank, one-word, repeated, very long and oddly encoded texts."""
    long = prose(5, 30_000)
    return [None, "", " \n\t ", "word", "Word", "...", prose(1, 50), prose(1, 50), prose(2, 9), long, long + " tail",
            "a b c\x1cd", "näive café ̈x", "<|endoftext|> İstanbul ΣΑΣ 12 34.5", "x" * 5_000]


def documents(spark, texts, extra=True):
    """A documents table with ids from 0, and columns whose names operators also use."""
    rows = [(i, t, "en", None, "own") for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, found string")
    return table if extra else table.select("doc_id", "text")
