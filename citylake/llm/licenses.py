"""Licence statements in documents.

Fixed phrases are counted wherever their words stand in a row.  Longer and edited
statements are found with a suffix automaton over the words of all templates: a
document streams through it word by word, which gives at each word the longest
run ending there that some template also holds.  Runs that follow each other in
document and template are chained, and a template whose words are covered well
enough by a chain labels the document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from citylake.llm.decontamination import SEPARATORS
from citylake.llm.textscan import Text, mix, slices, small_batches
from citylake.session import table_path

#: Phrases and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Public wordings by which texts and programs state their licence.
TEMPLATES = [
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("apache", "Licensed under the Apache License, Version 2.0."),
    ("apache", "You may not use this file except in compliance with the License. You may obtain a copy of the License at "
               "http://www.apache.org/licenses/LICENSE-2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
            "following conditions are met"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
            "License as published by the Free Software Foundation, either version 3 of the License, or any later version."),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("cc-by", "This work is licensed under the Creative Commons Attribution 4.0 International License."),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0."),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
]
RUN_WORDS = 3
COVERAGE = 0.7
GAP_WORDS = 10


def _words(text: str) -> list[int]:
    return Text(pa.array([text]), SEPARATORS, lower=True).hashes().tolist()


class TemplateAutomaton:
    """The smallest automaton that accepts every run of words of every template."""

    def __init__(self, templates: list[tuple[str, str]]):
        self.labels = [label for label, _ in templates]
        self.words = [_words(text) for _, text in templates]
        self.next: list[dict[int, int]] = [{}]
        self.link, self.longest = [-1], [0]
        self.ends: list[set[tuple[int, int]]] = [set()]
        for number, words in enumerate(self.words):
            state = 0
            for place, word in enumerate(words):
                state = self._extend(state, word)
                self.ends[state].add((number, place))
        for state in sorted(range(1, len(self.link)), key=lambda s: -self.longest[s]):
            self.ends[self.link[state]] |= self.ends[state]
        triples = [np.array(w, np.uint64) for w in self.words]
        self.triples = np.unique(np.concatenate([self._runs(t) for t in triples]))

    @staticmethod
    def _runs(words: np.ndarray) -> np.ndarray:
        count = max(len(words) - RUN_WORDS + 1, 0)
        return mix(sum(words[i:i + count] * np.uint64(2 * i + 3) for i in range(RUN_WORDS)))

    def _state(self, longest: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.longest.append(longest)
        self.ends.append(set())
        return len(self.link) - 1

    def _split(self, state: int, word: int) -> int:
        """The state for exactly ``state`` followed by ``word``, cut off from a longer one if need be."""
        target = self.next[state][word]
        if self.longest[target] == self.longest[state] + 1:
            return target
        copy = self._state(self.longest[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new, state = self._state(self.longest[last] + 1, 0, {}), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word)
        return new

    def runs(self, words: Iterable[int]) -> Iterator[tuple[int, int, int]]:
        """(end, length, state) of each run that cannot be extended to the right."""
        state, length, place = 0, 0, -1
        for place, word in enumerate(words):
            if word not in self.next[state] and length >= RUN_WORDS:
                yield place, length, state
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.longest[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
        if length >= RUN_WORDS:
            yield place + 1, length, state

    def spans(self, words: list[int], start: int) -> Iterator[tuple[int, int, int, int, int]]:
        """(template, place there, first word, length, 0) of the runs of ``words``, which begin at word ``start``."""
        for end, length, state in self.runs(words):
            for template, place in self.ends[state]:
                yield template, place - length + 1, start + end - length, length, 0

    def chains(self, spans: list[tuple[int, int, int, int, int]]) -> list[tuple[str, int, int, float]]:
        """(label, first word, last word, covered share) of the templates that chained runs cover well enough."""
        open_chains: dict[int, list[list[int]]] = {}
        for template, place, first, length, _ in sorted(spans, key=lambda s: (s[2], s[1])):
            fits = [c for c in open_chains.setdefault(template, []) if c[2] <= place and c[1] < first <= c[1] + GAP_WORDS]
            if fits:
                chain = max(fits, key=lambda c: c[3])
                chain[1:] = [first + length - 1, place + length, chain[3] + length]
            else:
                open_chains[template].append([first, first + length - 1, place + length, length])
        found = [(self.labels[t], c[0], c[1], c[3] / len(self.words[t])) for t, chains in open_chains.items() for c in chains]
        return sorted(f for f in found if f[3] >= COVERAGE)


SPAN = "struct<label: string, first_word: long, last_word: long, covered: double>"
FOUND = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
         f"score double, spans array<{SPAN}>")


def license_statements(docs: DataFrame) -> DataFrame:
    """Phrases, labels and template spans of every row of ``docs``.

    ``n_base`` counts the phrases' places, ``first_word`` and ``last_word`` are
    the smallest and largest of them; ``labels`` adds those of the spans.  The
    score is the best covered share of a template, at least 0.5 with a phrase.
    Null and empty texts have no words and score 0.
    """
    automaton = TemplateAutomaton(TEMPLATES)
    phrases = [(np.array(_words(phrase), np.uint64), label) for phrase, label in PHRASES.items()]
    span = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("covered", pa.float64())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            text, rows = Text(part.column("text"), SEPARATORS, lower=True), part.num_rows
            words, row = text.hashes(), text.row
            places, base = [np.zeros(0, np.int64)], [set() for _ in range(rows)]
            for phrase, label in phrases:
                at = np.flatnonzero(words[:max(len(words) - len(phrase) + 1, 0)] == phrase[0])
                for i, word in enumerate(phrase):
                    at = at[words[at + i] == word]
                at = at[row[at] == row[at + len(phrase) - 1]]
                places.append(at)
                for r in np.unique(row[at]):
                    base[r].add(label)
            at = np.sort(np.concatenate(places))
            bounds = np.searchsorted(at, text.first)
            n_base = np.diff(bounds)
            has = n_base > 0
            first, last = np.zeros(rows, np.int64), np.zeros(rows, np.int64)
            first[has] = at[bounds[:-1][has]] - text.first[:-1][has]
            last[has] = at[bounds[1:][has] - 1] - text.first[:-1][has]

            shared = np.flatnonzero(np.isin(automaton._runs(words), automaton.triples)) if len(words) else np.zeros(0, np.int64)
            shared = shared[row[shared] == row[shared + RUN_WORDS - 1]]
            breaks = np.flatnonzero((np.diff(shared) > 1) | (np.diff(row[shared]) > 0)) + 1
            spans: dict[int, list] = {}
            for stretch in np.split(shared, breaks) if len(shared) else []:
                r, stop = int(row[stretch[0]]), int(stretch[-1]) + RUN_WORDS
                spans.setdefault(r, []).extend(automaton.spans(words[stretch[0]:stop].tolist(), int(stretch[0] - text.first[r])))
            chains = [automaton.chains(spans[r]) if r in spans else [] for r in range(rows)]
            labels = [",".join(sorted(b | {c[0] for c in chain})) for b, chain in zip(base, chains, strict=True)]
            score = [max([0.5 * bool(b), *(min(c[3], 1.0) for c in chain)]) for b, chain in zip(base, chains, strict=True)]
            found = [[dict(zip(("label", "first_word", "last_word", "covered"), c, strict=True)) for c in chain] for chain in chains]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").cast(pa.int64()), pa.array(text.n_words), pa.array(n_base), pa.array(first, mask=~has),
                 pa.array(last, mask=~has), pa.array([",".join(sorted(b)) for b in base]), pa.array(labels),
                 pa.array(score, pa.float64()), pa.array(found, pa.list_(span))],
                ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "spans"])

    return small_batches(docs).select("doc_id", "text").mapInArrow(run, FOUND)


def scan_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence statements of every document."""
    return license_statements(spark.read.parquet(table_path(base_dir, "documents")))
