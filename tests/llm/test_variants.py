"""Spelling variants against a brute-force comparison; all words are made up."""

import collections
import random

from faretap.llm import variants
from faretap.llm.variants import group_variants, word_occurrences


def near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def brute_force(words, factor=10):
    counts = {w: n for w, n in collections.Counter(words).items() if w and len(w) >= 7 and n >= 2}
    form, beside = {}, {}
    for w, n in counts.items():
        beside[w] = [o for o in counts if near(w, o)]
        best = min(beside[w], key=lambda o: (-counts[o], o), default=None)
        form[w] = best if best and counts[best] >= factor * n else None
    out = set()
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        out.add((w, n, len(beside[w]), form[w], counts[form[w]] if form[w] else None, root))
    return out


def made_up_words(seed):
    rng = random.Random(seed)
    out = []
    for _ in range(12):
        word = "".join(rng.choices("abé", k=rng.randint(7, 12)))
        out += [word] * rng.choice([2, 3, 200])
        for _ in range(25):
            at = rng.randrange(len(word))
            changed = word[:at] + rng.choice(["", "a", "b", "c", "aa", word[at] + "b"]) + word[at + 1:]
            out += [changed] * rng.choice([1, 2, 5, 21])
    return out


def test_variants_equal_brute_force(spark, monkeypatch):
    for seed, block in ((1, 50_000), (2, 10)):
        monkeypatch.setattr(variants, "ACCEPTOR_WORDS", block)
        chain = ["chained"] * 300 + ["chainex"] * 30 + ["chaixex"] * 3
        words = [*made_up_words(seed), *chain, None, "", "short", "once" * 2]
        table = spark.createDataFrame([(w,) for w in words], "word string")
        got = [tuple(r) for r in group_variants(table).collect()]
        assert len(got) == len(set(got))
        assert set(got) == brute_force(words)
        assert any(row[5] not in (row[0], row[3]) for row in got)


def test_words_are_long_runs_of_letters(documents):
    texts = [None, "", "Longword longword2 ab-cdefghi ÀBCDEFG\nabcdefghijklmnop" + " x" * 50]
    got = collections.Counter(r.word for r in word_occurrences(documents(texts)).collect())
    assert got == {"longword": 2, "cdefghi": 1, "Àbcdefg": 1, "abcdefghijklmnop": 1}
    assert group_variants(word_occurrences(documents(texts).limit(0))).count() == 0
