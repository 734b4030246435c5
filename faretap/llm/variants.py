"""Grouping the spelling variants of a vocabulary under their usual form.

Two words are near when one inserted, deleted or replaced letter turns one into
the other. Near pairs come from a composition of automata: the minimal acceptor of
the vocabulary, a transducer that makes one edit, and the acceptor again. Paths
through both acceptors run in the same state until the edit, so only what follows
it has to be compared, and minimal states share that work between words.

The composition is divided by the start of its paths. Of two near words, the
letters before or those after the edit make up half the shorter word, so words
that share this half (from the front, or from the back with words reversed) are
one group, and each pair is found in one group alone. A group only holds words of
one length, or one letter longer, with the same half. An acceptor is built for
many groups at a time; its first arc names the group.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faretap.llm.common import materialise

MIN_CHARS = 7
MIN_COUNT = 2
# How many times as frequent as a word its usual form has to be.
FORM_FACTOR = 10
# Words of the groups whose acceptor is built together.
ACCEPTOR_WORDS = 50_000
LETTERS = r"A-Za-zÀ-ÿ"


def word_occurrences(documents: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """(doc_id, word): every run of at least ``min_chars`` letters, A-Z lowered."""
    text = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    runs = F.regexp_extract_all(text, F.lit(f"[{LETTERS}]{{{min_chars},}}"), F.lit(0))
    return documents.select("doc_id", F.explode(runs).alias("word"))


class Acceptor:
    """The minimal automaton of sorted sequences of symbols. A state is its
    outgoing arcs and whether a sequence may end there; equal states are one."""

    def __init__(self, sequences: Iterator[tuple]):
        self._numbers: dict[tuple, int] = {}
        self.arcs: list[dict] = []
        self.final: list[bool] = []
        # The states along the last sequence can still get arcs.
        path: list[tuple[dict, list]] = [({}, [False])]
        last: tuple = ()
        for sequence in sequences:
            shared = 0
            while shared < min(len(last), len(sequence)) and last[shared] == sequence[shared]:
                shared += 1
            self._close(path, last, shared)
            path.extend(({}, [False]) for _ in sequence[shared:])
            path[-1][1][0] = True
            last = sequence
        self._close(path, last, 0)
        self.start = self._number(path[0])
        self._common: dict[tuple[int, int], list[str]] = {}

    def _close(self, path: list, last: tuple, keep: int) -> None:
        while len(path) > keep + 1:
            state = path.pop()
            path[-1][0][last[len(path) - 1]] = self._number(state)

    def _number(self, state: tuple[dict, list]) -> int:
        arcs, (final,) = state
        number = self._numbers.setdefault((final, *arcs.items()), len(self.arcs))
        if number == len(self.arcs):
            self.arcs.append(arcs)
            self.final.append(final)
        return number

    def common(self, a: int, b: int) -> list[str]:
        """All endings that lead from both states to an end."""
        key = (a, b) if a < b else (b, a)
        found = self._common.get(key)
        if found is None:
            left, right = self.arcs[a], self.arcs[b]
            found = [""] if self.final[a] and self.final[b] else []
            for letter, to in left.items():
                if letter in right:
                    found.extend(letter + rest for rest in self.common(to, right[letter]))
            self._common[key] = found
        return found

    def one_edit_pairs(self, group: object) -> Iterator[tuple[str, str]]:
        """The pairs of the group's endings that differ by exactly one edit."""
        waiting = [("", self.arcs[self.start][group])]
        while waiting:
            before, state = waiting.pop()
            arcs = list(self.arcs[state].items())
            for i, (letter, to) in enumerate(arcs):
                waiting.append((before + letter, to))
                for after in self.common(to, state):
                    # Of a run of equal letters, the last counts as the one left out.
                    if not after.startswith(letter):
                        yield before + after, before + letter + after
                for other, beside in arcs[i + 1:]:
                    for after in self.common(to, beside):
                        yield before + letter + after, before + other + after


def _groups(vocabulary: DataFrame) -> DataFrame:
    """(backward, size, half, rest, n): every word in its groups."""
    def entry(backward: bool, size: Column) -> Column:
        word = F.reverse("word") if backward else F.col("word")
        half = F.floor(size / 2).cast("int")
        return F.struct(F.lit(backward).alias("backward"), size.cast("int").alias("size"), word.substr(F.lit(1), half).alias("half"),
                        word.substr(half + 1, F.length("word")).alias("rest"), F.col("n"))

    length = F.length("word")
    entries = F.array(*[entry(backward, size) for backward in (False, True) for size in (length, length - 1)])
    return vocabulary.select(F.explode(entries).alias("e")).select("e.*")


def near_pairs(vocabulary: DataFrame) -> DataFrame:
    """(word, n, near, near_n) for every two near words of ``vocabulary`` (word, n),
    in both directions."""
    def pairs(held: list[tuple]) -> pa.RecordBatch:
        acceptor = Acceptor((key, *rest) for key, rest, _ in held)
        counts = {(key, rest): n for key, rest, n in held}
        out = []
        for key in dict.fromkeys(h[0] for h in held):
            backward, size, half = key
            for a, b in acceptor.one_edit_pairs(key):
                left, right = half + a, half + b
                if min(len(left), len(right)) != size:
                    continue
                if backward:
                    left, right = left[::-1], right[::-1]
                    if left[:size // 2] == right[:size // 2]:
                        continue
                n, m = counts[key, a], counts[key, b]
                out += ((left, n, right, m), (right, m, left, n))
        return pa.RecordBatch.from_arrays(
            [pa.array([o[k] for o in out], kind) for k, kind in enumerate((pa.string(), pa.int64()) * 2)],
            names=["word", "n", "near", "near_n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        group: list[tuple] = []
        for batch in batches:
            for backward, size, half, rest, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                key = (backward, size, half)
                if group and group[0][0] != key:
                    if len(group) > 1:
                        held += group
                    group = []
                    if len(held) >= ACCEPTOR_WORDS:
                        yield pairs(held)
                        held = []
                group.append((key, rest, n))
        if len(group) > 1:
            held += group
        if held:
            yield pairs(held)

    order = ["backward", "size", "half"]
    return _groups(vocabulary).repartition(*order).sortWithinPartitions(*order, "rest").mapInArrow(
        run, "word string, n long, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where following ``forms`` (word, form) ends. A form is more
    frequent than its word, so there are no circles; each round doubles the way."""
    roots = forms.withColumnRenamed("form", "root")
    while True:
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("__further"))
        moved = materialise(roots.join(on, "root", "left").select(
            "word", F.coalesce("__further", "root").alias("root"), F.col("__further").isNotNull().alias("__moved")), "roots")
        roots = moved.drop("__moved")
        if moved.where("__moved").isEmpty():
            return roots


def group_variants(words: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT,
                   factor: int = FORM_FACTOR) -> DataFrame:
    """(word, n, n_near, form, form_n, root) for the vocabulary of ``words`` (word),
    which has a row for each occurrence.

    The vocabulary is the words of at least ``min_chars`` letters that occur
    ``min_count`` times or more. A word's form is its most frequent near word
    (ties: the first in code-point order) when that occurs at least ``factor``
    times as often, else null; its root is where forms lead in the end, or the word
    itself. Null words are left out; an empty table gives an empty result.
    """
    vocabulary = (
        words.where(F.length("word") >= min_chars).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)
    )
    vocabulary = materialise(vocabulary, "vocabulary")
    near = near_pairs(vocabulary).groupBy("word", "n").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("top"))
    is_form = -F.col("top.less") >= factor * F.col("n")
    near = materialise(near.select(
        "word", "n_near", F.when(is_form, F.col("top.near")).alias("form"), F.when(is_form, -F.col("top.less")).alias("form_n")), "near")
    roots = _roots(near.where("form is not null").select("word", "form"))
    return vocabulary.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form", "form_n",
        F.coalesce("root", "word").alias("root"))
