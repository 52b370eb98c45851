"""Token alignment against plain Python over the tokenizer libraries (all texts are made up)."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest

from citylake.llm import token_alignment

FOLDER = os.environ["TOKENIZER_DIR"]
A, B = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


def mixed(seed: int, size: int) -> str:
    pick = random.Random(seed)
    return "".join(pick.choice(["anti", "the", "é", "'s", " ", " ", " ", "\n", "1", "23", ".", ",", "token", "ß", "日本", "😀", "izer", "un"]) for _ in range(size))


TEXTS = [None, "", " ", "a", "a  b ", " lead", "x▁y", "<|endoftext|> <s> it's", "日本語の文章です。", "\x00a\tb", "x" * 3000] + [mixed(i, 30 + 9 * i) for i in range(50)] + [mixed(99, 20_000)]


def by_hand(texts):
    """The rows that the texts give, one token after the other."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders

    first, second = Tokenizer.from_file(A), SentencePieceProcessor(model_file=B)
    first.encode_special_tokens = True
    names = {c: b for b, c in zip([*range(33, 127), *range(161, 173), *range(174, 256)], map(chr, [*range(33, 127), *range(161, 173), *range(174, 256)]), strict=True)}
    names |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in names.values())}
    assert decoders.ByteLevel().decode([chr(0x120) + "a"]) == " a" and names[chr(0x120)] == 32
    aligned = []
    for text in texts:
        target, groups, links = b" " + (text or "").encode(), [], []
        ids_a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        ids_b = second.encode(text or "")
        bytes_a = [bytes(names[c] for c in first.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i in ids_b for p in [second.id_to_piece(i)]]
        if not text or b"".join(bytes_a) != target or b"".join(bytes_b) != target:
            aligned.append(([], [], "", []))
            continue
        ends_a, ends_b = {}, {}
        for ends, spelled in ((ends_a, bytes_a), (ends_b, bytes_b)):
            at = 0
            for i, piece in enumerate(spelled):
                at += len(piece)
                ends[at] = i
        a = b = 0
        for end in sorted(set(ends_a) & set(ends_b)):
            groups.append(",".join(map(str, ids_a[a:ends_a[end] + 1])) + "|" + ",".join(map(str, ids_b[b:ends_b[end] + 1])))
            links.append((ids_a[ends_a[end]], ids_b[ends_b[end]]))
            a, b = ends_a[end] + 1, ends_b[end] + 1
        aligned.append((ids_a, ids_b, ";".join(groups), links))
    return aligned


@pytest.mark.parametrize("frequent", [0, 5, 200_000])
def test_equals_merging_one_by_one(spark, frequent):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)] + [(7, "twice", "x"), (7, "twice", "x"), (None, "no id", "x")],
                                 "doc_id long, text string, links string").repartition(3)
    given = docs.collect()
    aligned = by_hand([r["text"] for r in given])
    counts = Counter(link for _, _, _, links in aligned for link in links)
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    expect = [(r["doc_id"], len(a), len(b), len(links), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
               hashlib.sha256(groups.encode()).hexdigest() if groups else "") for r, (a, b, groups, links) in zip(given, aligned, strict=True)]
    found = token_alignment.summarized(token_alignment.align_tokens(docs, A, B), frequent=frequent)
    key = lambda r: (r[0] is None, r)
    assert sorted(map(tuple, found.collect()), key=key) == sorted(expect, key=key)
    assert sum(len(a) > 0 for a, *_ in aligned) > 50


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.summarized(token_alignment.align_tokens(docs, A, B)).collect() == []
