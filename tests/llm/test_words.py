"""Word hashes and slices against plain Python, and their memory."""

import re
import tracemalloc

import pyarrow as pa

from faretap.llm import words
from faretap.llm.near_dedup import WORD_BYTES, shingle_sets
from faretap.llm.tokens import in_slices


def test_words_are_those_of_the_pattern_whatever_the_chunk(monkeypatch):
    texts = [None, "", " a b\tA ", "x", "xyz é" * 30, "long" * 50, "b a", "a", "\n", "tail "]
    monkeypatch.setattr(words, "CHUNK_BYTES", 16)
    hashes, counts, starts, ends = words.hashed_words(pa.array(texts), WORD_BYTES)
    expected = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    assert counts.tolist() == [len(e) for e in expected]
    joined = "".join(t or "" for t in texts).encode()
    assert [joined[a:b].decode() for a, b in zip(starts, ends)] == [w for e in expected for w in e]
    lowered = [w.lower() for e in expected for w in e]
    assert len(set(hashes.tolist())) == len(set(lowered))
    assert len(set(zip(hashes.tolist(), lowered))) == len(set(lowered))
    sliced = words.hashed_words(pa.array(texts)[3:6], WORD_BYTES)
    assert sliced[0].tolist() == hashes[3:3 + sum(map(len, expected[3:6]))].tolist()


def test_slices_are_bounded_by_rows_and_bytes():
    batch = pa.record_batch({"n": pa.array(range(8)), "t": pa.array(["ab", None, "x" * 50, "abc", "abcd", "", "a", "b"])})
    got = [c[0].to_pylist() for c in in_slices([batch, batch.slice(0, 0)], rows=3, size=6)]
    assert got == [[0, 1], [2], [3], [4, 5, 6], [7]]


def test_long_texts_take_bounded_memory():
    text = " ".join(f"word{i}" for i in range(3_200))
    batch = pa.record_batch({"t": pa.array([text + str(i) for i in range(2_000)])})
    assert batch.nbytes > 50_000_000
    tracemalloc.start()
    for (texts,) in in_slices([batch]):
        shingle_sets(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 200_000_000
