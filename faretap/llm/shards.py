"""Token shards in training order.

Documents are joined into sequences of equal length. A keyed Feistel network
permutes the sequence numbers, and values outside the range walk on along their
cycle, so every sequence gets its own slot in the training order without a sort
or a table of random numbers, and any slot can be traced back. Ranges of slots
go to shard files whose records all have the same size: sequence ``k`` of a
shard starts at ``k * stride``, so a reader resumes at any slot by seeking.

Shards pass through Spark's text writer, which puts a separator after each row.
The separator here is the two bytes of token 0, the end-of-document token, which
also is the last token of every sequence.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faretap.llm.common import materialise, read_table
from faretap.llm.near_dedup import mix64
from faretap.llm.tokens import in_slices, vocabulary_path, word_tokenizer
from faretap.sinks.warehouse import new_run_dir

SEQUENCE_TOKENS = 2048
SHARD_SEQUENCES = 8192
END_OF_DOCUMENT = 0
TOKEN_BYTES = 2
ROUNDS = 4
ORDER_KEY = 20260501


def permute(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """The places of ``numbers`` (each below ``size``) in the order that ``key`` names."""
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    mask, shift = np.uint64((1 << half) - 1), np.uint64(half)

    def shuffle(x: np.ndarray) -> np.ndarray:
        left, right = x >> shift, x & mask
        for turn in range(ROUNDS):
            left, right = right, left ^ (mix64(right + np.uint64((key + turn * 0x9E3779B97F4A7C15) % 2**64)) & mask)
        return left << shift | right

    out = shuffle(numbers.astype(np.uint64))
    while (outside := np.flatnonzero(out >= size)).size:
        out[outside] = shuffle(out[outside])
    return out.astype(np.int64)


def sequences(documents: DataFrame, vocabulary: str | None = None, tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """``documents`` (doc_id, text) as sequences of ``tokens`` token ids.

    Each task joins its documents, a closing token after each, and cuts the run
    into sequences that end with one more closing token; the last is filled up
    with it. Returns block and number (the task and the sequence in it),
    doc_ids, n_tokens (without filling), ids_crc32 and the compressed ids. Null
    and empty texts are one token.
    """
    path, content = vocabulary_path(vocabulary), tokens - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, codec = word_tokenizer(path), pa.Codec("zstd", 3)
        block, number = TaskContext.get().partitionId(), 0
        ids, owners = np.empty(0, np.uint16), pa.array([], pa.int64())
        position = np.empty(0, np.int64)  # of each waiting document's last token

        def cut(length: int) -> pa.RecordBatch:
            nonlocal ids, owners, position, number
            count = -(-length // content)
            columns: list[list] = [[], [], [], []]
            for k in range(count):
                piece = ids[k * content:min((k + 1) * content, length)]
                full = np.full(tokens, END_OF_DOCUMENT, "<u2")
                full[:len(piece)] = piece
                first, last = np.searchsorted(position, [k * content, k * content + len(piece) - 1])
                for column, value in zip(columns, (
                        owners.slice(first, last - first + 1).to_pylist(), len(piece), zlib.crc32(full.tobytes()),
                        codec.compress(full.tobytes(), asbytes=True)), strict=True):
                    column.append(value)
            ids, kept = ids[length:], int(np.searchsorted(position, length))
            owners, position = owners.slice(kept), position[kept:] - length
            out = pa.RecordBatch.from_arrays(
                [pa.array([block] * count, pa.int64()), pa.array(range(number, number + count), pa.int64()),
                 pa.array(columns[0], pa.list_(pa.int64())), pa.array(columns[1], pa.int64()),
                 pa.array(columns[2], pa.int64()), pa.array(columns[3], pa.binary())],
                names=["block", "number", "doc_ids", "n_tokens", "ids_crc32", "packed"])
            number += count
            return out

        for doc_ids, texts in in_slices(batches):
            new, starts = tokenizer.encode(texts, END_OF_DOCUMENT)
            position = np.concatenate([position, starts[1:] - 1 + len(ids)])
            owners = pa.concat_arrays([owners, doc_ids.cast(pa.int64())])
            ids = np.concatenate([ids, new.astype(np.uint16)])
            if len(ids) >= content:
                yield cut(len(ids) // content * content)
        if len(ids):
            yield cut(len(ids))

    return documents.select("doc_id", "text").mapInArrow(
        run, "block long, number long, doc_ids array<long>, n_tokens long, ids_crc32 long, packed binary")


def in_training_order(made: DataFrame, key: int = ORDER_KEY) -> DataFrame:
    """``made`` (of ``sequences``, written out) plus each sequence's global ``slot``.

    Blocks are numbered on from one another, which takes a window over one row
    per task of the run that made them.
    """
    blocks = made.groupBy("block").agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    total = made.count()

    @F.pandas_udf("long")
    def slot(number: pd.Series) -> pd.Series:
        return pd.Series(permute(number.to_numpy(), total, key))

    return made.join(F.broadcast(blocks), "block").withColumn("slot", slot(F.col("first") + F.col("number"))).drop("first")


def write_shards(ordered: DataFrame, path: str, per_shard: int = SHARD_SEQUENCES) -> None:
    """Writes ``ordered`` as one file for each ``per_shard`` slots, in slot order."""
    last = ordered.agg(F.max("slot")).first()[0]
    if last is None:
        return

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, size = pa.Codec("zstd"), None
        for shard, slot, tokens, packed in in_slices(batches):
            values = [codec.decompress(p.as_buffer(), n, asbytes=True)[:-TOKEN_BYTES]
                      for p, n in zip(packed, tokens.to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([shard, slot, pa.array(values, pa.binary())], names=["shard", "slot", "value"])

    (
        ordered.select(shard_of(F.col("slot"), per_shard).alias("shard"), "slot",
                       F.lit(SEQUENCE_TOKENS * TOKEN_BYTES).alias("bytes"), "packed")
        .repartitionByRange(last // per_shard + 1, "shard")
        .mapInArrow(unpack, "shard long, slot long, value binary")
        .sortWithinPartitions("shard", "slot")
        .select("shard", F.col("value").cast("string"))
        .write.partitionBy("shard").option("lineSep", "\0" * TOKEN_BYTES).text(path)
    )


def shard_of(slot: Column, per_shard: int = SHARD_SEQUENCES) -> Column:
    """The shard that holds ``slot``."""
    return F.floor(slot / per_shard).cast("long")


def write_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes all documents as token shards and returns each sequence's place."""
    made = materialise(sequences(read_table(spark, source_dir, "documents")), "sequences")
    ordered = in_training_order(made)
    write_shards(ordered, new_run_dir(spark, "shards"))
    return ordered.select("slot", shard_of(F.col("slot")).alias("shard"),
                          (F.col("slot") % SHARD_SEQUENCES * SEQUENCE_TOKENS * TOKEN_BYTES).alias("byte_offset"),
                          "n_tokens", "ids_crc32", "doc_ids")
