"""Best-fit packing of documents into training sequences.

Documents longer than a sequence are cut into full pieces; every piece is then
placed so that few sequences are needed. Each Spark task packs the pieces of
its own documents, a block of ``BLOCK_PIECES`` at a time, so nothing is
shuffled and memory is bounded. A block's last sequences may stay partly
empty, which costs less than one sequence in thousands.

A block is packed by bin completion with branch and bound. Best-fit decreasing
gives the first solution. If it needs more sequences than the total length
demands, the search fills one sequence at a time around the largest remaining
piece, trying only fillings that no other filling dominates, and gives up a
branch once its waste rules out a better solution.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from faretap.llm.common import read_table
from faretap.llm.tokens import in_slices, vocabulary_path, word_tokenizer

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
BLOCK_PIECES = 50_000
# Fillings tried per sequence, and returns to an earlier choice per block before
# the best solution so far is taken. Steps onward are not counted, so the search
# completes a solution however many sequences the block needs.
FILLINGS_PER_NODE = 6
SEARCH_NODES = 2_000
# Above this many pieces the full sequences of the first solution stay as they are.
SEARCH_PIECES = 500

PIECE_SCHEMA = ("doc_id long, piece int, start long, length long, ids_crc32 long, "
                "sequence_id long, offset long")


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Sequences of lengths, each length going where it leaves the least room."""
    rooms: dict[int, list[list[int]]] = {}
    free = 0  # bit r is set when some sequence has room r
    out = []
    for length in sorted(lengths, reverse=True):
        fitting = free >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            sequence = rooms[room].pop()
            if not rooms[room]:
                free &= ~(1 << room)
        else:
            room, sequence = capacity, []
            out.append(sequence)
        sequence.append(length)
        if room > length:
            rooms.setdefault(room - length, []).append(sequence)
            free |= 1 << (room - length)
    return out


def _fillings(present: int, counts: list[int], room: int, most: int) -> list[list[int]]:
    """Up to ``most`` undominated ways to fill ``room``, least waste first.

    A filling without waste ends the list. The last length of a filling is always the largest that fits, since any
    smaller one in its place wastes more.
    """
    found: list[tuple[int, list[int]]] = []
    smallest = (present & -present).bit_length() - 1

    def extend(room: int, limit: int, chosen: list[int]) -> None:
        candidates = present & ((1 << (min(room, limit) + 1)) - 1)
        first = True
        while candidates and len(found) < most and not (found and found[-1][0] == 0):
            length = candidates.bit_length() - 1
            candidates &= ~(1 << length)
            if chosen.count(length) >= counts[length]:
                continue
            if first or room - length >= smallest:
                extend(room - length, length, [*chosen, length])
            first = False
        if first:
            found.append((room, chosen))

    extend(room, room, [])
    return [chosen for _, chosen in sorted(found, key=lambda f: f[0])]


def complete_bins(lengths: list[int], capacity: int, nodes: int = SEARCH_NODES) -> list[list[int]]:
    """``lengths`` (each 1 to ``capacity``) in as few sequences as the search finds."""
    best = best_fit_decreasing(lengths, capacity)
    if len(lengths) > SEARCH_PIECES:
        full = [sequence for sequence in best if sum(sequence) == capacity]
        rest = [length for sequence in best if sum(sequence) < capacity for length in sequence]
        if full and rest:
            return full + complete_bins(rest, capacity, nodes)
    total = sum(lengths)
    least = -(-total // capacity)
    counts = [0] * (capacity + 1)
    for length in lengths:
        counts[length] += 1
    present = sum(1 << length for length, n in enumerate(counts) if n)

    def move(filling: list[int], by: int) -> None:
        nonlocal present
        for length in filling:
            counts[length] += by
            present = present | (1 << length) if counts[length] else present & ~(1 << length)

    path: list[tuple[list[int], list[list[int]]]] = []
    waste = 0
    choices: list[list[int]] | None = None
    while len(best) > least and nodes > 0:
        allowed = (len(best) - 1) * capacity - total
        if choices is None:
            if not present:
                best = [filling for filling, _ in path]
                choices = []
                continue
            largest = present.bit_length() - 1
            move([largest], -1)
            fillings = _fillings(present, counts, capacity - largest, FILLINGS_PER_NODE) if present else [[]]
            move([largest], 1)
            choices = [[largest, *f] for f in fillings]
        if choices and waste + capacity - sum(choices[0]) <= allowed:
            filling, rest = choices[0], choices[1:]
            move(filling, -1)
            waste += capacity - sum(filling)
            path.append((filling, rest))
            choices = None
        elif path:
            nodes -= 1
            filling, choices = path.pop()
            move(filling, 1)
            waste -= capacity - sum(filling)
        else:
            break
    return best


def _place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Sequence number and offset of each piece, and the number of sequences."""
    waiting: dict[int, list[int]] = {}
    for i in np.argsort(lengths, kind="stable")[::-1].tolist():
        waiting.setdefault(int(lengths[i]), []).append(i)
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    full = waiting.pop(capacity, [])
    sequence[full], offset[full] = np.arange(len(full)), 0
    bins = complete_bins([n for n, items in waiting.items() for _ in items], capacity)
    for number, filling in enumerate(bins, start=len(full)):
        at = 0
        for length in filling:
            i = waiting[length].pop()
            sequence[i], offset[i] = number, at
            at += length
    return sequence, offset, len(full) + len(bins)


def _pieces(ids: np.ndarray, starts: np.ndarray, capacity: int) -> tuple[np.ndarray, ...]:
    """Row, piece number, start, length and checksum of every piece of the texts."""
    sizes = np.diff(starts)
    per_text = -(-sizes // capacity)
    row = np.repeat(np.arange(len(sizes)), per_text)
    piece = np.arange(len(row)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    start = piece * capacity
    length = np.minimum(sizes[row] - start, capacity)
    data, at = memoryview(ids.astype("<u4", copy=False)).cast("B"), (starts[row] + start) * 4
    crc = np.fromiter((zlib.crc32(data[a:b]) for a, b in zip(at.tolist(), (at + length * 4).tolist(), strict=True)),
                      np.int64, len(row))
    return row, piece, start, length, crc


def pack(documents: DataFrame, vocabulary: str | None = None, capacity: int = SEQUENCE_TOKENS,
         closing_id: int = END_OF_DOCUMENT) -> DataFrame:
    """The place of every piece of ``documents`` (doc_id, text) in a sequence.

    A document is its token ids and ``closing_id``, so null and empty texts take
    one token. Repeated rows are packed as often as they occur. The sequence
    number holds the task's number in its upper bits.
    """
    path = vocabulary_path(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(path)
        next_sequence = TaskContext.get().partitionId() << 32
        held: list[tuple] = []

        def flush() -> pa.RecordBatch:
            nonlocal next_sequence
            doc = pa.concat_arrays([h[0] for h in held])
            piece, start, length, crc = (np.concatenate([h[k] for h in held]) for k in range(1, 5))
            sequence, offset, used = _place(length, capacity)
            out = pa.RecordBatch.from_arrays(
                [doc, pa.array(piece, pa.int32()), *map(pa.array, (start, length, crc, sequence + next_sequence, offset))],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])
            next_sequence += used
            held.clear()
            return out

        for doc_ids, texts in in_slices(batches):
            ids, starts = tokenizer.encode(texts, closing_id)
            row, *rest = _pieces(ids, starts, capacity)
            held.append((doc_ids.take(pa.array(row)), *rest))
            if sum(len(h[0]) for h in held) >= BLOCK_PIECES:
                yield flush()
        if held:
            yield flush()

    return documents.select("doc_id", "text").mapInArrow(run, PIECE_SCHEMA)


def pack_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's pieces and their places in the training sequences."""
    return pack(read_table(spark, source_dir, "documents"))
