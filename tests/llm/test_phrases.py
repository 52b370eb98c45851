"""Phrase mining against plain Python (all texts are made up)."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from citylake.llm import phrases

SMALL = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def chatter(seed: int, size: int) -> str:
    pick = random.Random(seed)
    words = ["New York", "new york city", "the", "Île", "île de la cité", "a", "in", "état", "x\x0by", "of the", "by and large", "B"]
    return "".join(pick.choice(words) + pick.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n"]) for _ in range(size))


def by_hand(rows, least, top, covered=80, longest=4):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(SMALL)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                for i in range(len(words) - size + 1):
                    counts[lang or "und"][tuple(words[i:i + size])] += 1
    result = []
    for lang, f in counts.items():
        found, scored = {p: n for p, n in f.items() if len(p) > 1 and n >= least}, []
        for p, a in found.items():
            around = [n for q, n in found.items() if len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))]
            if all(100 * n < covered * a for n in around):
                score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        result += [(lang, i, p.decode(), -a, left, right, totals[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(result)


@pytest.mark.parametrize(("least", "shards", "bits", "parts"), [(30, 4, 26, 7), (5, 3, 8, 4), (2, 4, 20, 1), (30, 1, 16, 3)])
def test_equals_counting_everything(spark, least, shards, bits, parts):
    rows = [(("en", "fr", None)[i % 3], chatter(i, 40 + i)) for i in range(120)] + [("en", None), ("fr", ""), ("de", "einmal"), (None, " . ")]
    rows += [("en", chatter(5, 3000))] + [("fr", chatter(7, 30))] * 40
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int").repartition(parts)
    found = phrases.collocations(docs, least=least, top=25, shards=shards, bits=bits)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == by_hand(rows, least, 25)


def test_words_that_are_codes_of_other_languages(spark):
    rows = [("es", "de es de"), ("de", "es de es"), ("de", "es es"), ("fr", "fr de"), ("de", "de fr"), ("", "de")] * 3
    docs = spark.createDataFrame(rows, "lang string, text string").coalesce(1)
    assert sorted(map(tuple, phrases.collocations(docs, least=2).collect())) == by_hand(rows, 2, phrases.TOP)


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
