"""Token counts against the tokenizer libraries themselves (all texts are made up)."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest

from citylake.llm import token_counts

ODD = [None, "", " ", "  \n", "it's 'sad 's x'll !'s ('re", "a  b c　 d e   f", "\x1c \x85 x\x00 y", "été à l’été, déjà", "日本語の 文章。 です", "x" * 5000,
       "a<|endoftext|>b <|endoftext|>", "12a3 4,5 --- 6", "tab\tand\r\n\r\n lines\n\n", "😀 😀👍🏽 é", "слово, слово слово"]


def mixed(seed: int, size: int) -> str:
    pick = random.Random(seed)
    return "".join(pick.choice(["a", "the", "é", "’", "'", "'s", " ", " ", "  ", "\n", "\t", "1", "23", ".", ",", " ", " ", "ß", "日", "…", "\x1f", "!"]) for _ in range(size))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
@pytest.mark.parametrize("words", [0, 40, 30_000])
def test_counts_equal_the_library(spark, name, words, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = ODD + [mixed(i, 400) for i in range(60)] + [mixed(99, 60_000)]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)] + [(3, "twice", 7), (3, "twice", 7), (None, "no id", 7)],
                                 "doc_id long, text string, n_tokens int").repartition(3)
    if name.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        expect = SentencePieceProcessor(model_file=path).encode
    else:
        from tokenizers import Tokenizer

        plain = Tokenizer.from_file(path)
        expect = lambda text: plain.encode(text, add_special_tokens=False).ids
    found = token_counts.count_tokens(docs, path, limit=300, words=words).collect()
    wanted = [(r["doc_id"], len((r["text"] or "").encode()), len(expect(r["text"] or ""))) for r in docs.collect()]
    key = lambda r: (r[0] is None, r)
    assert sorted(((r["doc_id"], r["n_bytes"], r["n_tokens"]) for r in found), key=key) == sorted(wanted, key=key)
    assert all(r["over_limit"] == (r["n_tokens"] > 300) for r in found)


def test_long_texts_are_counted_in_blocks(monkeypatch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    monkeypatch.setattr(token_counts, "BLOCK_BYTES", 100)
    text = mixed(5, 20_000)
    table = token_counts.HashTable(token_counts.np.zeros(0, "u8"), token_counts.np.zeros(0, "i8"))
    found = token_counts.TokenCounter(path).count(pa.array([text, "x"]), table)
    assert found.tolist() == [len(Tokenizer.from_file(path).encode(text, add_special_tokens=False)), 1]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_counts.count_tokens(docs).collect() == []
