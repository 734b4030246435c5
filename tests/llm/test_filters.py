"""Quality rules, licenses, personal data and language against plain Python.

All texts are made up for the tests.
"""

import collections
import re

import pytest
from pyspark.sql import functions as F

from faretap.llm import language, licenses, pii, quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LONG = " ".join(f"word{i} of story{i} and" for i in range(30))
ODD = [None, "", " \n\t ", "one", "a b a b a b", "x\ny\nx\n\nx", LONG, LONG, "# $ % & | < >\nthe", "é ñ   wide",
       "same line here\n" * 40, "a b c d a b c", LONG + "\n" + "!!! " * 200]


def measures(text):
    text = text or ""
    words = WORD.findall(text)
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    count = collections.Counter(runs)
    covered = {i + k for i, run in enumerate(runs) if count[run] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_quality_measures_equal_plain_python(documents):
    got = quality.judge(documents(ODD)).collect()
    assert len(got) == len(ODD)
    for row in got:
        assert tuple(row[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == measures(
            ODD[row.doc_id])
    kept = {r.doc_id for r in got if r.kept}
    assert kept == {6, 7}


def test_quality_keeps_columns_and_handles_clashing_names(documents):
    table = documents(ODD).withColumn("kept", F.lit("mine")).withColumn("row", F.lit(1)).withColumn("n_words", F.lit(0))
    kept = quality.keep_good_documents(table)
    assert kept.columns == table.columns
    assert {(r.doc_id, r.kept) for r in kept.collect()} == {(6, "mine"), (7, "mine")}
    assert quality.keep_good_documents(table.limit(0)).count() == 0


def test_license_phrases_and_reworded_notices(documents):
    texts = [None, "", "Released UNDER the  MIT-License.", "apache license version 2 Apache License, Version 2",
             "intro\nThis work is licensed under the GNU General Public License, version 3.\nmore",
             "version 3 of the general public, licensed under gnu: the license", "the license of the public is under version",
             "cc by\nnc"]
    got = {r.doc_id: r for r in licenses.scan(documents(texts)).collect()}
    assert [got[i].labels for i in range(8)] == ["", "", "mit", "apache-2", "gpl-3", "gpl-3", "", "cc-by-nc"]
    assert [got[i].n_base for i in range(8)] == [0, 0, 1, 2, 0, 0, 0, 1]
    assert (got[3].first_word, got[3].last_word, got[3].n_words) == (0, 4, 8)
    assert (got[0].first_word, got[0].n_words, got[4].base_labels) == (None, 0, "")
    assert all(0 <= r.score <= 1 for r in got.values())


def test_license_notices_wrap_over_lines(documents):
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy\n"
           "of this software and associated documentation files")
    bsd = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that"
    filler = "some other words\n" * 30
    texts = [mit, bsd, *["x " * k + filler + mit + "\n" + filler + bsd for k in range(0, 40, 3)]]
    got = {r.doc_id: r.labels for r in licenses.scan(documents(texts)).collect()}
    assert [got[i] for i in range(len(texts))] == ["mit", "bsd"] + ["bsd,mit"] * (len(texts) - 2)


def best_labels(text, containment):
    """The labels by comparing every passage with every notice."""
    words, found = re.findall("[a-z0-9]+", text.lower()), []
    for label, notice, names in licenses.NOTICES:
        template = set(notice.split())
        for i, word in enumerate(words):
            passage = set(words[i:i + licenses.PASSAGE * len(notice.split())])
            shared = len(passage & template)
            if word in template and passage >= set(names.split()) and shared >= containment * len(template) - 1e-9:
                found.append((licenses.FAMILIES.get(label, label), i, shared, label))
    return ",".join(sorted({label for family, i, shared, label in found if not any(
        family == f and abs(i - j) <= licenses.PLACE_WORDS and more > shared for f, j, more, _ in found)}))


@pytest.mark.parametrize("containment", [0.8, licenses.CONTAINMENT])
def test_license_join_equals_comparing_everything(documents, containment):
    """The prefix and block filters lose no match."""
    notices = [notice.split() for _, notice, _ in licenses.NOTICES]
    texts = [" ".join(words[k:]) for words in notices for k in range(4)]
    texts += [" ".join([*a, *["and"] * gap, *b]) for a in notices for b in notices[::3] for gap in (0, 20, 45)]
    got = {r.doc_id: r.labels for r in licenses.scan(
        documents(texts), phrases={"no such phrase": "none"}, containment=containment).collect()}
    assert [got[i] for i in range(len(texts))] == [best_labels(text, containment) for text in texts]


def test_reworded_notices_get_the_license_that_fits_best(documents):
    expected = {
        "Distributed under the GNU General Public License version 3": "gpl-3",
        "Distributed under the GNU Lesser General Public License, version 3": "lgpl-3",
        "You may use it under the Apache License, Version 2.0": "apache-2",
        "Shared under the Creative Commons Attribution-ShareAlike 4.0 International License": "cc-by-sa",
        "Licensed under the Eclipse Public License version 2.0": "",
        "Licensed under the GNU General Public License version 3.\n" + "word " * 12
        + "licensed under the GNU Lesser General Public License version 3": "gpl-3,lgpl-3",
    }
    got = {r.doc_id: r.labels for r in licenses.scan(documents(list(expected))).collect()}
    assert [got[i] for i in range(len(expected))] == list(expected.values())


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def fixed_spans(text):
    """The four kinds by Python's own pattern engine."""
    out = []
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        out.append((m.start(), 0, m.end()))
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            out.append((m.start(), 1, m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 12 <= len(digits) <= 19 and luhn(digits):
            out.append((m.start(), 2, m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            out.append((m.start(), 3, m.end()))
    return sorted(out)


def test_fixed_spans_equal_python_patterns(documents):
    texts = ["", "a@b.c_d@e.f", "x@y", "😀 me.too@mail.example.com, 1.2.3.4.5.6.7.8 and 256.1.1.1 or 001.2.3.4",
             "card 4111 1111 1111 1111 or 4111-1111-1111-1112", "+1 (017) 555-7713 +12 +1.2.3", "1" * 600,
             "a" * 500, "p@q.r " * 2_000, "a.b" * 50 + "@x" + ".y" * 4_000, "a@b.c.@d.e", "12  34 5--6", "9 " * 20_000]
    got = documents(texts).select("doc_id", pii.fixed_spans(F.col("text")).alias("s")).collect()
    for row in got:
        assert [tuple(s) for s in row.s] == fixed_spans(texts[row.doc_id]), texts[row.doc_id][:60]


def test_long_runs_take_linear_time(documents):
    texts = ["1" * 300_000, "a" * 300_000, "1." * 100_000, "+" * 300_000]
    got = documents(texts).select(pii.fixed_spans(F.col("text")).alias("s")).collect()
    assert sum(len(r.s) for r in got[:2]) == 0 and len(got[2].s) == 25_000


def test_context_reveals_unseen_identifiers(documents):
    texts = [f"our client number 10.20.30.{i} is on file" for i in range(8)] + [
        "our client number 10.20.30.999 is on file", "we sold 10.20.30.999 of them", None, "nothing here"]
    got = {r.doc_id: r for r in pii.find(documents(texts)).collect()}
    start = texts[8].index("10.")
    assert [tuple(s) for s in got[8].spans] == [(start, pii.KINDS.index("id"), start + 12)] and got[8].base == []
    assert got[9].spans == [] and got[10].spans == [] and got[11].spans == []
    assert all(got[i].spans == got[i].base and len(got[i].base) == 1 for i in range(8))


def test_language_on_held_out_texts(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    predicted = language.identify_documents(spark, f"{data_dir}/sf0.01").join(table.select("doc_id", "lang"), "doc_id")
    right, n = predicted.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 100 and right > 0.98


def test_language_odd_texts_and_no_training(spark, documents):
    table = documents(["the cat and the hat", "the dog", None, "", "123 !?", "x" * 3_000_000])
    models = language.train(table.where("text is not null"))
    got = {r.doc_id: r for r in language.predict(table, models).collect()}
    assert [got[i].lang_pred for i in range(6)] == ["en", "en", "und", "und", "und", "en"]
    assert all(0 <= r.score <= 1 for r in got.values())
    untrained = language.predict(table, language.train(table.limit(0))).collect()
    assert {r.lang_pred for r in untrained} == {"und"}


def test_code_lengths_are_those_of_escaping_byte_by_byte(spark, documents):
    """The cost table equals walking the context tree for every byte."""
    import math

    import pyarrow as pa

    text, probe = "abracadabra abrac", "abrab xcad"
    models = language.train(documents([text]))
    codes = [0, 0, *[b + 1 for b in text.encode()]]
    trees = collections.defaultdict(collections.Counter)
    for i in range(2, len(codes)):
        for order in range(3):
            trees[tuple(codes[i - order:i])][codes[i]] += 1
    total, seen = 0.0, [0, 0, *[b + 1 for b in probe.encode()]]
    for i in range(2, len(seen)):
        for order in (2, 1, 0):
            followers = trees.get(tuple(seen[i - order:i]))
            if not followers:
                continue
            n, kinds = sum(followers.values()), len(followers)
            if followers[seen[i]]:
                total += math.log2((n + kinds) / followers[seen[i]])
                break
            followers.pop(seen[i], None)
            total += math.log2((n + kinds) / kinds)
        else:
            total += 8
    assert abs(models.total_bits(pa.array([probe]))[0, 0] - total) < 1e-3


def test_discovered_identifiers_make_further_patterns_trusted(documents):
    """All numbers and sentences are made up."""
    known = [f"our client number 10.20.30.{i} is on file" for i in range(8)]
    unseen = [f"our client number 10.20.30.99{i} is on file" for i in range(4)]
    again = [f"this passport code 10.20.30.99{i} was read" for i in range(5)]
    clean = [f"we sold {n}00000 tons of it" for n in range(1, 9)]
    got = {r.doc_id: r for r in pii.find(documents(known + unseen + again + clean)).collect()}
    assert all(len(got[i].spans) == 1 for i in range(17))
    assert all(got[i].spans == [] for i in range(17, 25))


def test_long_notice_with_a_changed_word_is_found(documents):
    mit = "Permission is hereby given, free of charge, to any person obtaining a copy of this software"
    texts = [mit, "Licensed under the license of this software, version 2.0", "the software is free of charge to any person"]
    assert {r.doc_id: r.labels for r in licenses.scan(documents(texts)).collect()} == {0: "mit", 1: "", 2: ""}
