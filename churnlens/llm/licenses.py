"""Licence notices in texts, by a generalised suffix automaton.

The automaton accepts every run of words of the known wordings. Reading a text
through it gives, at each word, the longest run of wording that ends there.
Runs that cannot be extended are chained, in the order of both the text and
the wording, into the spans that a wording covers.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.types import (ArrayType, DoubleType, LongType, StringType, StructField, StructType)

from churnlens.llm.license_texts import MARKS, NOTICES, PHRASES
from churnlens.llm.text import per_text, words


class WordAutomaton:
    """Generalised suffix automaton over the words of several wordings.

    State 0 is the empty run. ``next``, ``link`` and ``longest`` are its
    steps, suffix links and longest runs. ``ends`` holds for each state where
    its runs end, as (wording, place of the last word).
    """

    def __init__(self, wordings: Sequence[Sequence[bytes]]):
        self.next: list[dict] = [{}]
        self.link, self.longest = [-1], [0]
        self.ends: list[set] = [set()]
        self.whole: list[int] = []
        for number, wording in enumerate(wordings):
            state = 0
            for place, word in enumerate(wording):
                state = self._append(state, word)
                self.ends[state].add((number, place))
            self.whole.append(state)
        for state in sorted(range(1, len(self.next)), key=lambda s: -self.longest[s]):
            self.ends[self.link[state]] |= self.ends[state]
        self.ends[0] = set()

    def _state(self, longest: int, steps: dict, link: int) -> int:
        self.next.append(steps)
        self.link.append(link)
        self.longest.append(longest)
        self.ends.append(set())
        return len(self.next) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """Give the shorter runs of ``target`` that come from ``state`` a state of their own."""
        copy = self._state(self.longest[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state != -1 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _append(self, last: int, word: bytes) -> int:
        if (known := self.next[last].get(word)) is not None:
            return known if self.longest[known] == self.longest[last] + 1 else self._split(last, word, known)
        new, state = self._state(self.longest[last] + 1, {}, 0), last
        while state != -1 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state != -1:
            target = self.next[state][word]
            self.link[new] = (target if self.longest[target] == self.longest[state] + 1
                              else self._split(state, word, target))
        return new


def matches(automaton: WordAutomaton, text: Sequence[bytes], least: dict[int, int]) -> list[tuple[int, int, int]]:
    """(state, last word, length) of each run of wording that ends at a word and cannot be longer or go on.

    States in ``least`` are reported at every place where their run of that
    length ends, whether it goes on or not.
    """
    known, link, longest = automaton.next, automaton.link, automaton.longest
    found, state, length, start = [], 0, 0, known[0]
    for i, word in enumerate(text):
        if word not in start:
            if length > 1:
                found.append((state, i - 1, length))
            state = length = 0
            continue
        if (to := known[state].get(word)) is None:
            if length > 1:
                found.append((state, i - 1, length))
            while to is None:
                state = link[state]
                to = known[state].get(word)
            length = longest[state]
        state, length = to, length + 1
        if length >= least.get(state, length + 1):
            found.append((state, i, -length))
    if length > 1:
        found.append((state, len(text) - 1, length))
    return found


def chain(runs: list[tuple[int, int, int]], most_gap: int) -> list[tuple[int, int, int]]:
    """Chains of runs of one wording, best first, as (words covered, first word, last word).

    A run is (last word in the text, last word in the wording, length). A run
    may follow another if it ends later in both and starts at most
    ``most_gap`` words after it; words that both cover count once.
    """
    runs = sorted(runs)
    best, before, low = [], [], 0
    widest = max(n for _, _, n in runs)
    for i, (end, place, n) in enumerate(runs):
        while runs[low][0] < end - widest - most_gap:
            low += 1
        score, earlier = n, None
        for j in range(low, i):
            last, at, _ = runs[j]
            if last < end and at < place and end - n - last <= most_gap and place - n - at <= most_gap:
                gain = best[j] + min(n, end - last, place - at)
                if gain > score:
                    score, earlier = gain, j
        best.append(score)
        before.append(earlier)
    found, used = [], set()
    for i in sorted(range(len(runs)), key=lambda i: (-best[i], runs[i])):
        path, at = [], i
        while at is not None and at not in used:
            path.append(at)
            at = before[at]
        used.update(path)
        if at is None:
            found.append((best[i], runs[path[-1]][0] - runs[path[-1]][2] + 1, runs[i][0]))
    return found


def best_apart(spans: list[tuple[str, int, int, float]]) -> list[tuple[str, int, int, float]]:
    """Of spans that overlap, the one that covers most of its notice; equal shares go to the longer span."""
    taken, kept = bytearray(max((s[2] for s in spans), default=-1) + 1), []
    for span in sorted(spans, key=lambda s: (-s[3], s[1] - s[2], s)):
        _, first, last, _ = span
        if 1 not in taken[first:last + 1]:
            taken[first:last + 1] = b"\1" * (last + 1 - first)
            kept.append(span)
    return sorted(kept)


SPAN = StructType([StructField("label", StringType()), StructField("first_word", LongType()),
                   StructField("last_word", LongType()), StructField("coverage", DoubleType())])
FOUND = StructType([
    StructField("n_words", LongType()), StructField("phrase_labels", ArrayType(StringType())),
    StructField("phrase_starts", ArrayType(LongType())), StructField("spans", ArrayType(SPAN)),
    StructField("score", DoubleType())])


def license_scan(text: Column, phrases: Sequence[tuple[str, str]] = PHRASES,
                 notices: Sequence[tuple[str, str]] = NOTICES, least_run: int = 4, most_gap: int = 12,
                 least_coverage: float = 0.6, marks: Mapping[str, Sequence[Sequence[str]]] = MARKS) -> Column:
    """A struct of what each whole text says about its licence.

    ``phrase_labels`` and ``phrase_starts`` name every place of a phrase, in
    text order. ``spans`` are the parts that chained runs of at least
    ``least_run`` words show to be a notice, with the covered share of its
    words. A label in ``marks`` also needs one wording of each of its groups,
    unchanged, in the span or up to ``least_run`` words after it. Spans do not
    overlap: the best-fitting one stays. ``score`` is the largest covered share of any wording, 1 for a
    phrase. Null and empty texts have no words, no places and score 0.
    """
    wordings = [(label, words(t.encode())) for label, t in (*phrases, *notices)]

    needed = {label: [[b" " + b" ".join(words(t.encode())) + b" " for t in group] for group in groups]
              for label, groups in marks.items()}

    def make():
        automaton = WordAutomaton([w for _, w in wordings])
        phrase_at = defaultdict(list)
        for number in range(len(phrases)):
            phrase_at[automaton.whole[number]].append(number)
        under: dict[int, list[int]] = {}
        for state in sorted(range(len(automaton.next)), key=automaton.longest.__getitem__):
            under[state] = [*phrase_at[state], *(under[automaton.link[state]] if state else ())]
        least = {s: min(len(wordings[p][1]) for p in held) for s, held in under.items() if held}

        def one(text):
            w = words(text)
            places, runs = set(), defaultdict(list)
            for state, end, length in matches(automaton, w, least):
                if length < 0:
                    places.update((end - len(wordings[p][1]) + 1, wordings[p][0])
                                  for p in under[state] if len(wordings[p][1]) <= -length)
                elif length >= least_run:
                    for number, place in automaton.ends[state]:
                        runs[number].append((end, place, length))
            spans, score = [], 1.0 if places else 0.0
            for number, found in runs.items():
                label, wording = wordings[number]
                for covered, first, last in chain(found, most_gap):
                    share = min(1.0, covered / len(wording))
                    score = max(score, share)
                    if number >= len(phrases) and share >= least_coverage:
                        part = b" " + b" ".join(w[first:last + 1 + least_run]) + b" "
                        if all(any(t in part for t in group) for group in needed.get(label, ())):
                            spans.append((label, first, last, share))
            places = sorted(places)
            return len(w), [p[1] for p in places], [p[0] for p in places], best_apart(spans), score
        return one

    return per_text(make, FOUND, text)
