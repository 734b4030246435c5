"""Finding and removing passages of benchmark items in training documents.

The items' word sequences form one generalised suffix automaton. Documents are
streamed through it: for every word the automaton keeps the longest run of words
ending there that some item holds, so a passage is found however it is cut out of
an item. Most of a document can't match: only stretches in which every two
neighbouring words also stand side by side in an item are streamed, the others
are ruled out at once by array operations.

An automaton has a bounded number of words. More items than that take further
passes over the documents, each with the automaton of the next block of items.
"""

from __future__ import annotations

import pickle
from array import array
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faretap.llm.common import materialise, read_table
from faretap.llm.tokens import in_slices
from faretap.llm.words import bytes_outside, hashed_words

# A word is a run of digits, letters and non-ASCII characters.
WORD_BYTES = bytes_outside((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
WORDS = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WINDOW_WORDS = 10
# A document of which passages make up more than this share is dropped whole.
MAX_SHARE = 0.5
# Words of one automaton, which takes some 100 bytes a word, and of one piece of an item.
BLOCK_WORDS = 250_000
PIECE_WORDS = 10_000

MATCH = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("n_hit", T.LongType()),
    T.StructField("spans", T.ArrayType(T.StructType([
        T.StructField("start", T.IntegerType()), T.StructField("stop", T.IntegerType())]))),
    T.StructField("items", T.ArrayType(T.StringType())),
])
_MATCH_ARROW = pa.struct([
    ("n_words", pa.int64()), ("n_hit", pa.int64()),
    ("spans", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))), ("items", pa.list_(pa.string()))])


class ItemAutomaton:
    """The suffix automaton of word sequences, with the items of each window.

    States are numbered; 0 is the empty run. ``marks`` lists, for a state, the
    windows among its runs as (words, window number), and ``up`` leads from a
    state to the nearest one with marks, itself or along the suffix links.
    """

    def __init__(self, texts: pa.Array, items: list[str | None], window: int):
        hashes, counts, _, _ = hashed_words(texts, WORD_BYTES)
        self.vocabulary, ids = np.unique(hashes, return_inverse=True)
        self._next: list[dict[int, int]] = [{}]
        self.length, self.link = array("i", [0]), array("i", [-1])
        ends = np.cumsum(counts)
        sequences = [ids[a:b].tolist() for a, b in zip(ends - counts, ends, strict=True)]
        for sequence in sequences:
            last = 0
            for word in sequence:
                last = self._extend(last, word)
        self._mark(sequences, items, window)
        size = len(self.vocabulary)
        arcs = sorted((state * size + word, to) for state, out in enumerate(self._next) for word, to in out.items())
        self._keys, self._targets = array("q", [k for k, _ in arcs]), array("i", [t for _, t in arcs])
        del self._next
        pairs = [np.array(s[:-1], np.int64) * size + np.array(s[1:], np.int64) for s in sequences if len(s) > 1]
        self.pairs = np.unique(np.concatenate(pairs)) if pairs else np.empty(0, np.int64)

    def _new_state(self, length: int, link: int, out: dict[int, int]) -> int:
        self._next.append(out)
        self.length.append(length)
        self.link.append(link)
        return len(self._next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state of the runs of ``state`` followed by ``word``, divided from
        longer runs where these end in other places."""
        target = self._next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        shorter = self._new_state(self.length[state] + 1, self.link[target], dict(self._next[target]))
        self.link[target] = shorter
        while state >= 0 and self._next[state].get(word) == target:
            self._next[state][word] = shorter
            state = self.link[state]
        return shorter

    def _extend(self, last: int, word: int) -> int:
        if word in self._next[last]:
            return self._split(last, word)
        added = self._new_state(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self._next[last]:
            self._next[last][word] = added
            last = self.link[last]
        if last >= 0:
            self.link[added] = self._split(last, word)
        return added

    def _mark(self, sequences: list[list[int]], items: list[str | None], window: int) -> None:
        numbers: dict[tuple[int, int], int] = {}
        found: list[set[str]] = []
        for sequence, item in zip(sequences, items, strict=True):
            words, state = min(window, len(sequence)), 0
            for at, word in enumerate(sequence, start=1):
                state = self._next[state][word]
                while self.length[self.link[state]] >= words:
                    state = self.link[state]
                if at >= words:
                    number = numbers.setdefault((state, words), len(found))
                    if number == len(found):
                        found.append(set())
                    if item is not None:
                        found[number].add(item)
        self.items = [sorted(f) for f in found]
        self.marks: dict[int, list[tuple[int, int]]] = {}
        for (state, words), number in numbers.items():
            self.marks.setdefault(state, []).append((words, number))
        self.shortest = min((words for _, words in numbers), default=0)
        self.up = array("i", bytes(4 * len(self.length)))
        for state in np.argsort(np.array(self.length), kind="stable").tolist()[1:]:
            self.up[state] = state if state in self.marks else self.up[self.link[state]]

    def _step(self, state: int, word: int) -> int:
        key = state * len(self.vocabulary) + word
        at = bisect_left(self._keys, key)
        return self._targets[at] if at < len(self._keys) and self._keys[at] == key else -1

    def stretches(self, hashes: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word ids, and the start and end of each stretch of words that may hold
        a window. ``borders`` are the positions where texts begin."""
        if not len(hashes) or not self.shortest:
            none = np.empty(0, np.int64)
            return none, none, none
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[at] == hashes
        joined = np.zeros(len(hashes) + 1, bool)
        both = np.flatnonzero(known[:-1] & known[1:])
        keys = at[both] * len(self.vocabulary) + at[both + 1]
        if len(self.pairs):
            place = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
            joined[both[self.pairs[place] == keys] + 1] = True
        joined[borders] = False
        starts = np.flatnonzero(known & ~joined[:-1])
        stops = np.flatnonzero(known & ~joined[1:]) + 1
        long = stops - starts >= self.shortest
        return at, starts[long], stops[long]

    def stream(self, words: list[int]) -> tuple[list[tuple[int, int]], set[int]]:
        """The places (start, stop) and numbers of the windows that ``words`` hold."""
        places, numbers, state, longest = [], set(), 0, 0
        for at, word in enumerate(words, start=1):
            to = self._step(state, word)
            while to < 0 and state:
                state = self.link[state]
                longest = self.length[state]
                to = self._step(state, word)
            state, longest = (to, longest + 1) if to >= 0 else (0, 0)
            marked = self.up[state]
            while marked > 0:
                for size, number in self.marks[marked]:
                    if size <= longest:
                        places.append((at - size, at))
                        numbers.add(number)
                marked = self.up[self.link[marked]]
        return places, numbers


def _blocks(benchmark: DataFrame, window: int, block_words: int) -> tuple[DataFrame, int]:
    """(item, text, block): items in pieces that share ``window`` - 1 words with the
    next, dealt into blocks of some ``block_words`` words; and the number of blocks."""
    words = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(WORDS), F.lit(0))
    size = F.size("words")
    begins = F.filter(F.sequence(F.lit(0), size, F.lit(PIECE_WORDS)), lambda at: (at == 0) | (at + window <= size))
    pieces = (
        benchmark.select(F.col("item_id").cast("string").alias("item"), words.alias("words"))
        .where(size > 0).select("item", "words", F.explode(begins).alias("at"))
        .select("item", F.array_join(F.slice("words", F.col("at") + 1, F.lit(PIECE_WORDS + window - 1)), " ").alias("text"),
                F.least(size - F.col("at"), F.lit(PIECE_WORDS + window - 1)).alias("n"))
    )
    pieces = materialise(pieces, "items")
    total = pieces.agg(F.sum("n")).first()[0] or 0
    blocks = max(1, -(-total * 5 // (block_words * 4)))
    return pieces.withColumn("block", F.pmod(F.xxhash64("text"), F.lit(blocks))), blocks


def _automaton(pieces: DataFrame, window: int) -> bytes:
    """The automaton of ``pieces``, built in one task and sent as bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if held:
            table = pa.Table.from_batches(held).combine_chunks()
            texts, items = table["text"].combine_chunks(), table["item"].to_pylist()
            yield pa.record_batch({"automaton": pa.array([pickle.dumps(ItemAutomaton(texts, items, window))], pa.binary())})

    rows = pieces.select("item", "text").repartition(1).mapInArrow(run, "automaton binary").collect()
    return bytes(rows[0][0]) if rows else pickle.dumps(ItemAutomaton(pa.array([], pa.string()), [], window))


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], stop))
        else:
            out.append((start, stop))
    return out


def _match_texts(automaton: ItemAutomaton, texts: pa.Array, earlier: list[dict] | None) -> list[dict]:
    """One match (see ``MATCH``) for each text, with the passages of ``earlier`` ones."""
    hashes, counts, starts, stops = hashed_words(texts, WORD_BYTES)
    ends = np.cumsum(counts)
    begins = ends - counts
    out = earlier or [{"n_words": n, "n_hit": 0, "spans": [], "items": []} for n in counts.tolist()]
    ids, firsts, lasts = automaton.stretches(hashes, begins)
    hits: dict[int, tuple[list, set]] = {}
    for first, last in zip(firsts.tolist(), lasts.tolist(), strict=True):
        places, numbers = automaton.stream(ids[first:last].tolist())
        if places:
            row = int(np.searchsorted(ends, first, side="right"))
            spans, found = hits.setdefault(row, ([], set()))
            spans.extend((first + a, first + b) for a, b in places)
            found |= numbers
    offsets = np.concatenate([[0], np.cumsum([len((texts[r].as_py() or "").encode()) for r in range(len(texts))])]) if hits else []
    for row, (places, found) in hits.items():
        raw, at = texts[row].as_py().encode(), offsets[row]
        old = out[row]["spans"]
        if old:
            # Passages found with earlier blocks, back as word positions.
            text = raw.decode()
            word_starts = (starts[begins[row]:ends[row]] - at).tolist()
            places += [tuple(begins[row] + bisect_left(word_starts, len(text[:s[k]].encode())) for k in ("start", "stop"))
                       for s in old]
        places = _merged(places)
        out[row] = {
            "n_words": int(counts[row]), "n_hit": int(sum(b - a for a, b in places)),
            "spans": [{"start": len(raw[:starts[a] - at].decode()), "stop": len(raw[:stops[b - 1] - at].decode())}
                      for a, b in places],
            "items": sorted(set(out[row]["items"]).union(*(automaton.items[n] for n in found))),
        }
    return out


def match_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                   block_words: int = BLOCK_WORDS) -> DataFrame:
    """``documents`` plus ``match``: its number of words, the words that lie in
    passages of ``benchmark`` (item_id, text), the passages as merged spans of
    ``text`` in code points, end exclusive, and the items they come from.

    A passage is any ``window`` words in a row of an item, or a whole shorter item.
    Null and empty texts have no words and match nothing; so do items without
    words. Items that share an id count once, and an item without an id marks
    passages but isn't listed. A column named ``match`` is replaced.
    """
    pieces, blocks = _blocks(benchmark, window, block_words)
    documents = documents.drop("match")
    columns = documents.columns
    text_at = columns.index("text")
    for block in range(blocks):
        shared = documents.sparkSession.sparkContext.broadcast(
            _automaton(pieces.where(F.col("block") == block), window))
        later = block > 0

        def run(batches: Iterator[pa.RecordBatch], shared=shared, later=later) -> Iterator[pa.RecordBatch]:
            automaton = pickle.loads(shared.value)
            for values in in_slices(batches):
                earlier = values.pop().to_pylist() if later else None
                found = _match_texts(automaton, values[text_at], earlier)
                yield pa.RecordBatch.from_arrays([*values, pa.array(found, _MATCH_ARROW)], names=[*columns, "match"])

        schema = T.StructType([*documents.schema.fields[:len(columns)], T.StructField("match", MATCH)])
        documents = documents.mapInArrow(run, schema)
        if block + 1 < blocks:
            documents = materialise(documents, "matched")
    return documents


def remove_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                    max_share: float = MAX_SHARE) -> DataFrame:
    """``documents`` with the passages of ``benchmark`` cut out of ``text``, columns
    unchanged. A document loses its row when more than ``max_share`` of its words
    lie in passages."""
    rows = documents.select(F.struct("*").alias("row"), "text")
    matched = match_passages(rows, benchmark, window).where(F.col("match.n_hit") <= max_share * F.col("match.n_words"))
    text, spans = F.col("text"), F.col("match.spans")
    rest = F.array_join(F.zip_with(
        F.concat(F.array(F.lit(0)), spans["stop"]), F.concat(spans["start"], F.array(F.length(text))),
        lambda start, stop: text.substr(start + 1, stop - start)), "")
    cut = F.when(F.size(spans) > 0, rest).otherwise(text)
    return matched.select(F.col("row").withField("text", cut).alias("row")).select("row.*")


def match_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document comes from benchmark items, and from which."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    match = match_passages(documents, read_table(spark, source_dir, "benchmark"))
    return match.select(
        "doc_id", "match.n_words", "match.n_hit", F.size("match.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("match.items", ","), 256).alias("items_sha256"),
        (F.col("match.n_hit") > 0).alias("contaminated"))
