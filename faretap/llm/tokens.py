"""Token ids of many texts with a public tokenizer, inside Spark tasks."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_VOCABULARY = "word_bpe_49k.json"
# Words a task process remembers, and their characters; beyond this it starts afresh.
REMEMBERED_WORDS = 200_000
REMEMBERED_CHARS = 10_000_000
# Rows handled at a time, and their bytes; arrays on them take some ten times their size.
SLICE_ROWS = 2_000
SLICE_BYTES = 4_000_000
# Words given to the tokenizer as one text, with this character between them.
JOINED_WORDS = 200
MARK = "\x7f"
# Letters and punctuation never share a token, so "word," needs no entry beside "word".
BEFORE_PUNCTUATION = r"(\pL)([.,!?;:#%&*$]+)"


def vocabulary_path(path: str | None = None) -> str:
    """``path``, or the word vocabulary in the folder TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)


class WordTokenizer:
    """Encodes texts word by word, each different word once.

    For a vocabulary that drops white space and never joins words, the ids of a
    text are those of its words in order. Most words of a corpus recur, so the
    tokenizer only sees new ones; the rest is array indexing.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True  # their names in a text are plain text
        self._mark = self._tokenizer.encode(MARK, add_special_tokens=False).ids[0]
        self._forget()

    def _forget(self) -> None:
        self._slot: dict[str, int] = {}
        self._chars = 0
        self._ids = np.empty(0, np.uint32)
        self._ends = np.zeros(1, np.int64)

    def _slots(self, words: list[str]) -> np.ndarray:
        if len(self._slot) > REMEMBERED_WORDS or self._chars > REMEMBERED_CHARS:
            self._forget()
        known = self._slot
        new = [w for w in words if w not in known]
        if new:
            known.update(zip(new, range(len(known), len(known) + len(new)), strict=True))
            self._chars += sum(map(len, new))
            flat, ends = self._encode_words(new)
            self._ends = np.concatenate([self._ends, ends + len(self._ids)])
            self._ids = np.concatenate([self._ids, flat])
        return np.fromiter(map(known.__getitem__, words), np.int64, len(words))

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``words`` in one array and where each word's end.

        Many words form one text, which halves the time; the id of the mark
        after each word shows its end. Words that hold the mark go alone.
        """
        if any(MARK in w for w in words):
            encoded = [e.ids for e in self._tokenizer.encode_batch_fast(words, add_special_tokens=False)]
            return np.array([i for ids in encoded for i in ids], np.uint32), np.cumsum([len(ids) for ids in encoded])
        texts = [f" {MARK} ".join(words[i:i + JOINED_WORDS]) + f" {MARK}" for i in range(0, len(words), JOINED_WORDS)]
        ids = np.concatenate([np.array(e.ids, np.uint32)
                              for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)])
        is_mark = ids == self._mark
        return ids[~is_mark], np.flatnonzero(is_mark) - np.arange(len(words))

    def encode(self, texts: pa.Array, closing_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other with ``closing_id`` after
        each, and the position at which each text starts (one more at the end).
        Null texts are empty."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        words = pc.ascii_split_whitespace(pc.replace_substring_regex(texts, BEFORE_PUNCTUATION, r"\1 \2"))
        flat = words.flatten().dictionary_encode()
        if isinstance(flat, pa.ChunkedArray):
            flat = flat.combine_chunks()
        slots = self._slots(flat.dictionary.to_pylist())
        slots = slots[flat.indices.to_numpy(zero_copy_only=False)] if len(flat) else np.empty(0, np.int64)
        starts, sizes = self._ends[slots], self._ends[slots + 1] - self._ends[slots]
        word_ends = np.concatenate([[0], np.cumsum(sizes)])
        borders = words.offsets.to_numpy() - words.offsets[0].as_py()
        out_starts = word_ends[borders] + np.arange(len(borders))
        source = np.arange(word_ends[-1]) + np.repeat(starts - word_ends[:-1], sizes)
        ids = np.full(out_starts[-1], closing_id, np.uint32)
        shift = np.repeat(np.arange(len(texts)), np.diff(word_ends[borders]))
        ids[np.arange(word_ends[-1]) + shift] = self._ids[source]
        return ids, out_starts


def _row_bytes(batch: pa.RecordBatch) -> np.ndarray:
    """Bytes of text and binary values in each row of ``batch``."""
    total = np.zeros(batch.num_rows, np.int64)
    for column in batch.columns:
        if pa.types.is_string(column.type) or pa.types.is_binary(column.type) or pa.types.is_large_string(column.type):
            total += pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    return total


def in_slices(batches: Iterable[pa.RecordBatch], rows: int = SLICE_ROWS,
              size: int = SLICE_BYTES) -> Iterator[list[pa.Array]]:
    """The columns of ``batches``, at most ``rows`` rows and ``size`` bytes at a
    time. A row larger than that comes alone."""
    for batch in batches:
        ends = np.cumsum(_row_bytes(batch))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            fitting = int(np.searchsorted(ends, before + size, side="right"))
            stop = min(max(fitting, start + 1), start + rows)
            yield batch.slice(start, stop - start).columns
            start = stop


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer at ``path``; a task process keeps one."""
    return WordTokenizer(path)
