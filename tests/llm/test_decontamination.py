"""Benchmark passages against a brute-force search; all texts are made up."""

import random
import re

from pyspark.sql import functions as F

from faretap.llm.decontamination import match_passages, remove_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lowered(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]


def brute_force(text, items, window):
    words, hit, found = lowered(text), set(), set()
    for item, item_text in items:
        of_item = lowered(item_text)
        size = min(window, len(of_item))
        windows = {tuple(of_item[i:i + size]) for i in range(len(of_item) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(item)
    return len(words), len(hit), sorted(str(f) for f in found if f is not None)


def random_tables(spark, documents, seed):
    rng = random.Random(seed)
    letters = ["a", "B", "cé", "d", "e1"]
    items = [(i if i else None, rng.choice([" ", "-", "\n"]).join(rng.choices(letters, k=rng.choice([0, 1, 2, 3, 4, 7, 12]))))
             for i in range(12)]
    items += [(3, items[5][1]), (4, None), (5, items[5][1])]
    texts = [" ".join(rng.choices([*letters, "other", "A", "b,"], k=rng.choice([0, 1, 3, 10, 60]))) for _ in range(60)]
    texts += [None, "", "...", texts[9], "x" * 3000 + " " + (items[6][1] or "")]
    return documents(texts), spark.createDataFrame(items, "item_id long, text string"), texts, items


def test_passages_equal_brute_force(spark, documents):
    for seed, block_words, window in ((1, 1000, 4), (2, 16, 3), (3, 1000, 10)):
        docs, benchmark, texts, items = random_tables(spark, documents, seed)
        if window > 3:
            items = [(i, t) for i, t in items if len(lowered(t)) != 1]
            benchmark = benchmark.where(F.size(F.regexp_extract_all("text", F.lit(r"[A-Za-z0-9é]+"), F.lit(0))) != 1)
        got = {r.doc_id: r.match for r in match_passages(docs, benchmark, window, block_words).collect()}
        for i, text in enumerate(texts):
            assert (got[i].n_words, got[i].n_hit, got[i]["items"]) == brute_force(text, items, window), (seed, i)
            assert sum(len(lowered(text[s.start:s.stop])) for s in got[i].spans) == got[i].n_hit


def test_long_items_are_found_across_pieces(spark, documents, monkeypatch):
    monkeypatch.setattr("faretap.llm.decontamination.PIECE_WORDS", 5)
    item = " ".join(f"w{i}" for i in range(23))
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    texts = [" ".join(f"w{i}" for i in range(a, a + 4)) for a in range(20)] + ["w21 w22", "w20 w21 w22"]
    got = {r.doc_id: r.match.n_hit for r in match_passages(documents(texts), benchmark, 4).collect()}
    assert got == {i: 4 for i in range(20)} | {20: 0, 21: 0}


def test_removal_cuts_passages_and_drops_copies(spark, documents):
    item = "the answer to this made up question is forty two"
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    long = "Before é, " + "some text " * 20
    table = documents([long + item.upper() + "! after", item, None, "clean"]).withColumn("match", F.lit("mine"))
    got = remove_passages(table, benchmark, window=10)
    assert got.columns == table.columns
    assert {(r.doc_id, r.text, r.match) for r in got.collect()} == {
        (0, long + "! after", "mine"), (2, None, "mine"), (3, "clean", "mine")}
    assert remove_passages(table.limit(0), benchmark).count() == 0
    assert remove_passages(table, benchmark.limit(0)).count() == 4
