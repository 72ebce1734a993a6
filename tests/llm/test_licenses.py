import re

from pyspark.sql import functions as F

from churnlens.llm.license_texts import NOTICES, PHRASES
from churnlens.llm.licenses import WordAutomaton, license_scan, matches
from churnlens.llm.text import words
from tests.llm.made_texts import documents, odd_texts, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def scan(spark, texts, **options):
    found = documents(spark, texts).withColumn("found", license_scan(F.col("text"), **options))
    return [r["found"] for r in found.orderBy("doc_id").collect()]


def plain_places(text):
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    w = WORD.findall(lower)
    found = []
    for label, phrase in PHRASES:
        p = WORD.findall(phrase.lower())
        found += [(i, label) for i in range(len(w)) if w[i:i + len(p)] == p]
    return len(w), sorted(found)


def test_phrases_are_found_at_every_place(spark):
    texts = [*odd_texts(), "Released under the MIT License.", "under the under the MIT-license, under the mit license!",
             "cc by nc cc by cc BY_NC", "the Apache License, Version 2.0 of the apache license version 2",
             prose(3, 40) + " CC BY-NC 4.0 " + prose(4, 40), "under the mit licenses", "apache license"]
    for text, found in zip(texts, scan(spark, texts)):
        n, places = plain_places(text)
        assert found["n_words"] == n
        assert list(zip(found["phrase_starts"], found["phrase_labels"])) == places
        assert 0 <= found["score"] <= 1 and (found["score"] == 1 or not places)


def test_changed_notices_are_found_as_spans(spark):
    texts, expected = [], []
    for label, notice in NOTICES:
        w = notice.split()
        if len(w) > 30:
            del w[20:22]
        texts.append(prose(7, 30) + "\n" + " ".join(w) + "\n" + prose(8, 30))
        expected.append(label)
    texts.append(prose(9, 500) + " of the software in the public use")
    *found, clean = scan(spark, texts)
    for label, row in zip(expected, found):
        best = max(row["spans"], key=lambda s: s["coverage"])
        assert best["label"] == label and best["coverage"] > 0.8
        assert 25 <= best["first_word"] <= 40
    assert clean["spans"] == [] and clean["score"] < 0.5


def test_sibling_licences_are_told_apart(spark):
    cc, gnu = "This work is licensed under a Creative Commons Attribution", "This work is licensed under the GNU "
    expected = {
        cc + " 4.0 International License": ["cc-by"], cc + " 3.0 Unported License": ["cc-by"],
        cc + "-NonCommercial 4.0 International License": ["cc-by-nc"],
        cc + "-Non-Commercial-ShareAlike 4.0 International License": ["cc-by-nc-sa"],
        cc + "-NoDerivatives 4.0 International License": ["cc-by-nd"],
        cc + "-NonCommercial-NoDerivatives 4.0 International License": ["cc-by-nc-nd"],
        gnu + "General Public License, version 2": ["gpl-2"], gnu + "General Public License, version 3": ["gpl-3"],
        gnu + "Lesser General Public License, version 3": ["lgpl-3"], gnu + "Affero General Public License, version 3": ["agpl-3"],
        gnu + "General Public License, version 1": []}
    found = scan(spark, [f"{prose(7, 30)} {text}. {prose(8, 30)}" for text in expected])
    assert [[s["label"] for s in row["spans"]] for row in found] == list(expected.values())


def test_automaton_gives_the_longest_run_at_each_word():
    wordings = [b"a b a b c".split(), b"b a a c b".split(), b"c c a b a".split()]
    automaton = WordAutomaton(wordings)
    runs = {tuple(w[i:j]) for w in wordings for i in range(5) for j in range(i + 1, 6)}
    text = b"x a b a a c b a b c c a b c x b a a".split()
    every = {s: 1 for s in range(1, len(automaton.next))}
    found = {end: -n for _, end, n in matches(automaton, text, every) if n < 0}
    for end in range(len(text)):
        longest = max((n for n in range(1, end + 2) if tuple(text[end - n + 1:end + 1]) in runs), default=0)
        assert found.get(end, 0) == longest


def test_repeated_notices_and_empty_table(spark):
    text = "\n".join([NOTICES[0][1]] * 300)
    spans = scan(spark, [text])[0]["spans"]
    assert len([s for s in spans if s["label"] == "mit"]) == 300
    assert scan(spark, []) == []
    assert words(None) == []
