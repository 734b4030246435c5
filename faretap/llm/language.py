"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts with counts of what followed them. A
byte is coded in the longest context that was seen; if it never followed that
context, an escape is coded and the next shorter context tried, down to plain
bytes. A text is written in the language whose model codes it in the fewest
bits.

Counts are frozen after training, so what a byte costs depends only on itself and
the ``ORDER`` bytes before it. The trees are therefore laid out as one table of
costs, and scoring a text is a lookup per byte: every byte of every text counts,
at any length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faretap.llm.common import read_table
from faretap.llm.tokens import in_slices

ORDER = 2
# About this many labelled texts of each language are counted.
TRAINING_TEXTS = 2_000
FOLDS = 5
UNKNOWN = "und"
# Bytes of text scored at a time.
CHUNK = 1 << 20


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: one in ``FOLDS``."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % FOLDS == 0, F.lit(True))


def _codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of ``texts`` plus one, after ``ORDER`` zeros before each text, and
    where each text starts (one more at the end)."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    starts = offsets - offsets[0] + ORDER * np.arange(len(offsets))
    codes = np.zeros(starts[-1], np.uint32)
    codes[np.arange(len(data)) + np.repeat(ORDER * np.arange(1, len(offsets)), np.diff(offsets))] = data
    filled = np.ones(len(codes), bool)
    for k in range(ORDER):
        filled[starts[:-1] + k] = False
    return codes + filled, starts


def count_contexts(labelled: DataFrame) -> DataFrame:
    """(lang, gram, n): how often each byte followed each context of ``ORDER``
    bytes, over ``labelled`` (text, lang)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, langs in in_slices(batches):
            langs = np.array(langs.to_pylist(), dtype=object)
            for lang in sorted(set(langs)):
                codes, starts = _codes(texts.filter(pa.array(langs == lang)))
                grams = codes[ORDER:].astype(np.int64)
                for k in range(1, ORDER + 1):
                    grams += codes[ORDER - k:len(codes) - k].astype(np.int64) * 257**k
                grams = grams[codes[ORDER:] > 0]
                values, n = np.unique(grams, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(values), pa.string()), pa.array(values), pa.array(n)], names=["lang", "gram", "n"])

    counted = labelled.select("text", "lang").mapInArrow(run, "lang string, gram long, n long")
    return counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def code_lengths(grams: np.ndarray, counts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """The bits that one language's model spends on each byte in each context.

    ``symbols`` maps byte codes to table positions; bytes that no language has
    seen share position 1, position 0 is the start of a text. The result has
    one axis for each context byte, oldest first, and a last one for the byte.
    """
    size = int(symbols.max()) + 1
    table = np.zeros((size,) * (ORDER + 1))
    np.add.at(table, tuple(symbols[grams // 257**k % 257] for k in range(ORDER, -1, -1)), counts)
    bits = np.full(size, 8.0)  # a byte that was never seen is one of 256
    for order in range(ORDER + 1):
        seen = table.sum(axis=tuple(range(ORDER - order)))
        total, kinds = seen.sum(axis=-1, keepdims=True), (seen > 0).sum(axis=-1, keepdims=True)
        with np.errstate(divide="ignore", invalid="ignore"):
            direct = np.log2((total + kinds) / seen)
            escape = np.log2((total + kinds) / kinds)
        shorter = np.broadcast_to(bits, seen.shape)
        bits = np.where(seen > 0, direct, np.where(total > 0, escape + shorter, shorter))
    return bits


class LanguageModels:
    """The cost tables of all languages and how common each language is."""

    def __init__(self, languages: list[str], symbols: np.ndarray, bits: np.ndarray, prior: np.ndarray):
        self.languages, self.symbols, self.bits, self.prior = languages, symbols, bits, prior

    def total_bits(self, texts: pa.Array) -> np.ndarray:
        """The code length of each text in each language, the language's own included."""
        size = int(self.symbols.max()) + 1
        codes, starts = _codes(texts)
        codes = self.symbols[codes]
        out = np.tile(self.prior, (len(texts), 1))
        owner = np.repeat(np.arange(len(texts)), np.diff(starts))
        for begin in range(ORDER, len(codes), CHUNK):
            end = min(begin + CHUNK, len(codes))
            at = codes[begin:end].astype(np.int64)
            for k in range(1, ORDER + 1):
                at += codes[begin - k:end - k].astype(np.int64) * size**k
            cost = self.bits[at]
            cost[codes[begin:end] == 0] = 0
            texts_here, first = np.unique(owner[begin:end], return_index=True)
            out[texts_here] += np.add.reduceat(cost, first, axis=0)
        return out


def train(labelled: DataFrame, per_language: int = TRAINING_TEXTS) -> LanguageModels:
    """Models of every language in ``labelled`` (doc_id, text, lang).

    Counts come from a seeded sample of about ``per_language`` texts for each
    language, which bounds the model whatever the size of the table.
    """
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(sizes)
    share = F.lit(0.0)
    for lang in languages:
        share = F.when(F.col("lang") == lang, F.lit(min(1.0, per_language / sizes[lang]))).otherwise(share)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)
    counted = count_contexts(labelled.where(draw < share)).toPandas()
    seen = np.unique(counted["gram"].to_numpy(np.int64) % 257)
    symbols = np.ones(257, np.int64)
    symbols[0] = 0
    symbols[seen] = np.arange(2, len(seen) + 2)
    tables = []
    for lang in languages:
        own = counted[counted["lang"] == lang]
        tables.append(code_lengths(own["gram"].to_numpy(np.int64), own["n"].to_numpy(np.float64), symbols).ravel())
    total = sum(sizes.values())
    prior = np.array([np.log2(total / sizes[lang]) for lang in languages])
    bits = np.stack(tables, axis=1).astype(np.float32) if tables else np.zeros((8, 0), np.float32)
    return LanguageModels(languages, symbols, bits, prior)


def predict(documents: DataFrame, models: LanguageModels) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``documents`` (doc_id, text).

    ``score`` is the probability of the language given the code lengths. Null
    texts, texts without a letter and all texts of an untrained model are
    ``und`` with score 0.
    """
    shared = documents.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = shared.value
        for doc_ids, texts in in_slices(batches):
            unknown = texts.is_null()
            bits = models.total_bits(texts.fill_null(""))
            best = bits.argmin(axis=1)
            score = 1 / np.exp2(np.minimum(bits.min(axis=1, keepdims=True) - bits, 0)).sum(axis=1)
            langs = pa.array(models.languages, pa.string()).take(pa.array(best))
            langs = pc.if_else(unknown, UNKNOWN, langs)
            score = pc.if_else(unknown, 0.0, pa.array(score))
            yield pa.RecordBatch.from_arrays([doc_ids, langs, score], names=["doc_id", "lang_pred", "score"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if not models.languages:
        return documents.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    id_type = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", F.when(lettered, F.col("text")).alias("text"))
    return texts.mapInArrow(run, f"doc_id {id_type}, lang_pred string, score double")


def identify_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The predicted language of every document, from models trained on the
    labelled documents outside the held-out fold."""
    documents = read_table(spark, source_dir, "documents")
    models = train(documents.where(~held_out(F.col("doc_id")) & F.col("lang").isNotNull() & F.col("text").isNotNull())
                   .select("doc_id", "text", "lang"))
    predicted = predict(documents.select("doc_id", "text"), models)
    return predicted.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
