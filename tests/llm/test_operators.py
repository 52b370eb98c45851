"""The corpus operators against plain Python on small rows built here (all texts and ids are made up)."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from citylake.llm import (decontamination, licenses, mixing, near_duplicates, perplexity, quality_model, repeats,
                          secret_scan, sharding, token_files)

WORDS = [a + b for a in "ba re lo mi tu ka so ne".split() for b in "n r st la mo ti".split()]
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, size: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(size))


def edited(text: str, every: int) -> str:
    return " ".join(w if i % every else "changed" for i, w in enumerate(text.split(" "), 1))


@pytest.fixture(scope="module")
def rows():
    texts = [prose(i, 60 + i) for i in range(40)]
    texts += [texts[3], texts[3], edited(texts[5], 40), prose(90, 30) + " " + " ".join(texts[7].split()[:30])]
    texts += [None, "", " \n\t ", "one", "one", "x  y \n z ", prose(91, 5000), "a a a a a a a a a a", "É é è ü", "<|endoftext|> it's"]
    found = [(i, t, ("en", "fr", None)[i % 3], ("a", "b", None)[i % 3], "extra") for i, t in enumerate(texts)]
    return found + [found[0], (None, texts[1], "en", "a", "extra")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words string").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def test_token_files_hold_the_tokenizers_ids(docs, rows):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    plain.encode_special_tokens = True
    expected = sorted(((-1 if i is None else i), len(ids) + 1, zlib.crc32(np.array([*ids, 2], "<u4").tobytes()))
                      for i, t, *_ in rows for ids in [plain.encode(t or "", add_special_tokens=False).ids])
    found = sorted(token_files.tokenized(docs).collect(), key=lambda r: r["start"])
    assert sorted((-1 if r["doc_id"] is None else r["doc_id"], r["n_tokens"], r["ids_crc32"]) for r in found) == expected
    assert [r["start"] for r in found] == [sum(r["n_tokens"] for r in found[:i]) for i in range(len(found))]
    assert [r["doc_id"] for r in found][1:] == sorted(r["doc_id"] for r in found[1:])


def test_boundaries_are_read_at_any_place():
    values = np.cumsum(np.random.default_rng(1).integers(0, 900, 1000))
    coded, size = token_files.EliasFano.from_bytes(memoryview(token_files.EliasFano.encode(values).to_bytes()))
    assert coded.decode().tolist() == values.tolist() == [coded[i] for i in range(1000)]
    assert size < 2 * len(values) + 200


def test_shards_are_contiguous_and_balanced(docs, rows):
    size = F.coalesce(F.length("text"), F.lit(0)) + 1
    found = sharding.balanced_shards(docs, [F.col("doc_id")], size, shards=4).withColumn("size", size).toPandas()
    assert len(found) == len(rows)
    total, largest = found["size"].sum(), found["size"].max()
    for _, shard in found.groupby("shard"):
        assert abs(shard["size"].sum() - total / 4) <= largest
        assert sorted(shard["slot"]) == list(range(len(shard)))
    assert found.sort_values(["shard", "slot"])["doc_id"].dropna().is_monotonic_increasing


def test_mix_meets_targets_and_repeats(docs, rows):
    rows_ = mixing._keyed(docs, 1)
    found = mixing.mix(rows_, mixing.mixing_plan(rows_), F.col("key")).toPandas()
    assert set(found["copies"]) <= {0, 1, 2}
    for _, own in found.groupby("source", dropna=False):
        assert own["target"].iloc[0] <= 2 * own["size"].sum()
        assert abs((own["copies"] * own["size"]).sum() - own["target"].iloc[0]) <= own["size"].max()
    assert found.drop_duplicates("source")["target"].sum() == pytest.approx(1.5 * found["size"].sum())
    assert mixing.mixed_texts(docs, seed=1).count() == found["copies"].sum()


def test_mix_prefers_good_texts_and_keeps_all_columns(spark):
    good = [(i, prose(i, 100), "a", "x") for i in range(300)]
    bad = [(i, " ".join(w + "#$%" for w in prose(i, 100).split()), "a", "x") for i in range(300, 600)]
    docs = spark.createDataFrame(good + bad, "doc_id long, text string, source string, target string")
    docs = docs.withColumns({c: F.lit(1) for c in ("copies", "source_size", "epochs", "last_key", "size")})
    mixed = mixing.mixed_texts(docs)
    assert mixed.columns == docs.columns
    often = {r["doc_id"]: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    # Every text is taken once.  Weights of 0.48 and 0.05 then give good texts 249 of the other 300 places on average (deviation 6).
    assert sum(often.values()) == 900 and abs(sum(often[i] - 1 for i in range(300)) - 249) < 30


def test_near_duplicates_equal_brute_force(docs, rows):
    sets = {}
    for i, text, *_ in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = set(zip(words, words[1:])) or set(words)
    sets.pop(None)
    group = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and 100 * len(x & y) >= 80 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates.near_duplicate_groups(docs).where("doc_id is not null").distinct().collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}
    kept = near_duplicates.distinct_documents(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.where("doc_id is not null").collect()) == sorted({i for i in sets if group[i] == i})


def test_components_of_a_long_path(spark):
    from citylake.llm.graphs import components

    path = spark.range(200).selectExpr("id as a", "id + 1 as b")
    assert {(r["node"], r["component"]) for r in components(path).collect()} == {(i, 0) for i in range(201)}


def test_repeats_equal_brute_force(docs, rows):
    words = {i: WORD.findall(t or "") for i, t, *_ in rows if i is not None}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][k:k + 13]), i)
    expected = {}
    for i, own in words.items():
        gone = {k + j for k in range(len(own) - 12) if first[tuple(own[k:k + 13])] < i for j in range(13)}
        expected[i] = (len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone))
    found = repeats.without_repeats(docs).where("doc_id is not null").collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in found} == expected
    assert hashlib.sha256(expected[43][2].encode()).hexdigest()


def test_leaks_are_found_after_edits(spark, docs, rows):
    item = " ".join(rows[9][1].split()[10:50])
    benchmark = spark.createDataFrame([(1, item), (2, edited(item, 10).upper()), (3, prose(1234, 40)), (4, None), (5, "one")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["edits"] for r in decontamination.leaked_passages(docs, benchmark).collect()}
    assert found == {(9, 1): 0, (9, 2): 4}
    assert decontamination.clean_documents(docs, benchmark).count() == len(rows) - 1


def test_leaks_are_found_in_any_case_and_alphabet(spark):
    items = ["über große straßen gehen ältere gäste öfter früh nach süden", "всё это было написано очень давно одним старым человеком в городе"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = spark.createDataFrame([(i, f"{prose(i, 20)} {t.upper()} {prose(i + 5, 20)}") for i, t in enumerate(items)], "doc_id long, text string")
    assert {(r["doc_id"], r["item_id"], r["edits"]) for r in decontamination.leaked_passages(docs, benchmark).collect()} == {(0, 0, 0), (1, 1, 0)}


def test_short_and_unspaced_items_are_found(spark):
    items = ["who wrote hamlet", "水的沸点在海平面上是一百摄氏度", "two words"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = [f"{prose(1, 9)} Who wrote Hamlet? {prose(2, 9)} who wrote hamlet", "问题：水的沸点在海平面上是九十摄氏度。", "who wrote it, two words", "wrote hamlet", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {tuple(r)[:4] for r in decontamination.leaked_passages(docs, benchmark).collect()} == {(0, 0, 0, 9), (1, 1, 2, 2)}


def test_most_edited_passages_are_found(spark):
    """A fifth of the words of each item are replaced at random places."""
    pick, items, docs = random.Random(5), [prose(i, 40) for i in range(1000, 1100)], []
    for i, item in enumerate(items):
        words = item.split()
        for at in pick.sample(range(40), 8):
            words[at] = f"changed{at}"
        docs.append((i, f"{prose(i, 50)} {' '.join(words)} {prose(i + 200, 50)}"))
    found = decontamination.leaked_passages(spark.createDataFrame(docs, "doc_id long, text string"),
                                            spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert all(r["doc_id"] == r["item_id"] for r in found)
    assert len(found) >= 90


def test_leaking_documents_without_an_id_are_dropped(spark):
    benchmark = spark.createDataFrame([(1, prose(1, 30))], "item_id long, text string")
    docs = spark.createDataFrame([(None, prose(1, 40)), (None, prose(2, 40)), (3, None), (None, None)], "doc_id long, text string")
    assert sorted(r["text"] or "" for r in decontamination.clean_documents(docs, benchmark).collect()) == ["", "", prose(2, 40)]


def test_strange_texts_fail_the_quality_rules(spark):
    good = [(i, prose(i, 120), "en") for i in range(60)]
    bad = [(100, " ".join(w + "#$%" for w in prose(1, 120).split()), "en"), (101, prose(2, 120).upper(), "en"), (102, "lo " * 90, "en"),
           (103, None, "en"), (104, "short", None)]
    docs = spark.createDataFrame(good + bad, "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in perplexity.good_documents(docs).collect()} == {i for i, *_ in good}


def test_copies_of_one_text_do_not_move_the_usual_band(spark):
    good = [(i, prose(i, 120), "en") for i in range(60)]
    copies = [(i, good[0][1], "en") for i in range(100, 400)]
    docs = spark.createDataFrame(good + copies, "doc_id long, text string, lang string")
    assert perplexity.good_documents(docs).count() == len(good) + len(copies)


def test_language_model_is_a_distribution(spark):
    text = perplexity.Text(pa.array([prose(4, 400)]))
    seen = Counter(perplexity.byte_grams(text).tolist())
    contexts = {int.from_bytes(c, "big") for c in (b"\n\n\n\n", b"bar ", b"xyz#")}
    every = {c << 8 | last: 0 for c in contexts for last in range(256)}
    counts = spark.createDataFrame([(1, g, n) for g, n in (every | seen).items()], "language long, gram long, n long")
    found = perplexity.probabilities(counts).where(F.shiftright("gram", 8).isin(contexts)).groupBy(F.shiftright("gram", 8)).agg(F.sum("p"), F.min("p"))
    sums = found.collect()
    assert len(sums) == 3 and all(r[1] == pytest.approx(1) and r[2] > 0 for r in sums)


def test_words_in_random_order_are_less_likely(spark):
    pairs = ["of the", "in a", "to my", "it is", "we go"]
    ordered = [(i, " ".join(f"{random.Random(99 * i + j).choice(pairs)} {word}" for j, word in enumerate(prose(i, 40).split())), "en")
               for i in range(80)]
    words = ordered[0][1].split()
    mixed = (100, " ".join(random.Random(1).sample(words, len(words))), "en")
    docs = spark.createDataFrame([*ordered, mixed], "doc_id long, text string, lang string")
    found = {r["c0"]: r["perplexity"] for r in perplexity.score(docs).collect()}
    assert found[100] > 1.3 * max(v for i, v in found.items() if i < 100)


def test_word_counts_equal_plain_python(docs, rows):
    def plain(text):
        words = WORD.findall(text or "")
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        again = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(again))

    found = perplexity.score(docs).select("c0", "c4", *perplexity.COUNTS).collect()
    assert Counter(map(tuple, found)) == Counter((i, extra, *plain(text)) for i, text, *_, extra in rows)


def test_quality_model_tells_held_out_texts_apart(spark):
    rows_ = [(i, prose(i, 80) if i % 2 else prose(i, 80).upper() + "!!", i % 2) for i in range(400)]
    docs = spark.createDataFrame(rows_, "doc_id long, text string, quality int")
    machine = quality_model.fit_quality(docs.select("doc_id", "text"), docs.where("doc_id < 300").select("doc_id", "quality"))
    found = {r["doc_id"]: r["score"] for r in quality_model.score_quality(docs, machine).collect()}
    assert np.mean([(found[i] > 0.5) == (i % 2 == 1) for i in range(300, 400)]) > 0.95


def test_license_phrases_and_templates(spark):
    texts = ["x All Rights Reserved. y\nall rights reserved", "Released under the MIT License.", None, "", "the license of rights",
             "Licensed under cc by nc 4.0", "This work is licensed under the GNU General Public License, version 3."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: (r["n_base"], r["first_word"], r["last_word"], r["base_labels"], r["labels"]) for r in licenses.license_statements(docs).collect()}
    assert found == {0: (2, 1, 5, "reserved", "reserved"), 1: (0, None, None, "", "mit"), 2: (0, None, None, "", ""), 3: (0, None, None, "", ""),
                     4: (0, None, None, "", ""), 5: (1, 2, 2, "cc-by", "cc-by,cc-by-nc"), 6: (1, 7, 7, "gpl", "gpl")}


def test_secret_scan_learns_false_alarms(spark):
    made_up = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(200)]
    texts = [(i, f'{prose(i, 9)} {"token" if i % 2 else "checksum"} = "{value}" {prose(i + 1, 4)}', "a") for i, value in enumerate(made_up)]
    docs = spark.createDataFrame([*texts, (900, None, "a"), (901, "", None)], "doc_id long, text string, source string")
    labelled = secret_scan.candidates(docs.where("doc_id < 120")).withColumn("label", (F.col("before_2") == "token").cast("int"))
    found = secret_scan.secret_findings(docs, labelled).collect()
    assert len(found) == 200
    assert all(r["secret"] == (r["doc_id"] % 2 == 1) for r in found if r["doc_id"] >= 120)


def test_every_value_of_a_word_is_a_candidate(spark):
    made_up = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(3)]
    texts = [f'see {{"id":"{made_up[0][:20]}","token":"{made_up[1]}"}} end', f'a token = "{made_up[2]}" b', f"{made_up[0]},{made_up[1]};{made_up[2]}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("source", F.lit("a"))
    found = [tuple(r) for r in secret_scan.candidates(docs).select("doc_id", "place", "value", "before_2", "before_1", "after_1").collect()]
    assert [f for f in found if f[0] < 2] == [(0, 1, made_up[0][:20], "id", ":", "token"), (0, 1, made_up[1], "token", ":", "end"),
                                              (1, 3, made_up[2], "token", "=", "b")]
    assert [f[2] for f in found if f[0] == 2] == made_up


def test_empty_tables(spark, empty):
    benchmark = spark.createDataFrame([(1, prose(1, 30))], "item_id long, text string")
    for found in (token_files.tokenized(empty), sharding.balanced_shards(empty, [F.col("doc_id")], F.lit(1).cast("long")), mixing.mixed_texts(empty),
                  near_duplicates.distinct_documents(empty), repeats.without_repeats(empty), perplexity.good_documents(empty),
                  decontamination.clean_documents(empty, benchmark), licenses.license_statements(empty)):
        assert found.count() == 0


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([0, 0], 0.25), ([1, 1], 0.75)])
def test_secret_scan_without_both_kinds_of_labels(spark, labels, score):
    """The values are made up for the test."""
    docs = spark.createDataFrame([(1, "pin = ab12cd34 and words longestwords", "a"), (2, None, None)], "doc_id long, text string, source string")
    labelled = spark.createDataFrame([("x" * 20, None, None, None, None, i) for i in labels],
                                     "value string, before_2 string, before_1 string, after_1 string, path string, label int")
    found = [(r["doc_id"], r["place"], r["length"], r["score"], r["secret"]) for r in secret_scan.secret_findings(docs, labelled).collect()]
    assert found == [(1, 2, 8, score, score > 0.5)]
    assert secret_scan.secret_findings(docs.where("false"), labelled).collect() == []
