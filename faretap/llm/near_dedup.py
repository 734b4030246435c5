"""Near-duplicate groups of documents by one-permutation MinHash.

A document's set is its distinct runs of five words. One hash of each run both
picks a bin and ranks the run in it, so one pass yields the whole signature;
empty bins borrow from bins that the hash of (bin, attempt) names, the same for
every document (optimal densification). Documents that agree on a band of
signature values meet in a bucket.

A bucket does not compare all its members. Each is paired with one centre, so a
bucket of n documents gives n - 1 pairs, which are checked on the full sets.
The centre is the document that shares most buckets with others, since the least
edited copy of a text is the one that most copies are close to. Buckets that then
still hold several groups pair the members of different groups through further
centres, round after round, until a round finds no link. Exact copies are reduced
to one representative beforehand.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faretap.llm.common import materialise, read_table, with_row_keys
from faretap.llm.components import connected_components
from faretap.llm.tokens import in_slices
from faretap.llm.words import bytes_outside, hashed_words, mix64

SHINGLE_WORDS = 5
MIN_PERCENT = 85
BINS = 125
BAND_ROWS = 5
# Centres of a bucket in each round after the first.
CENTRES_PER_ROUND = 4
# Identifiers take 8 bytes, so this many are broadcast; more are joined by shuffle.
BROADCAST_IDS = 2_000_000
EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)

# Words are divided by ASCII white space.
WORD_BYTES = bytes_outside((0x20, 0x20), (0x09, 0x0D))


def shingle_sets(texts: pa.Array, words: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The sorted distinct hashes of the word runs of each text. A text with
    fewer words than a run is one run; a text without words has none."""
    hashes, counts, _, _ = hashed_words(texts, WORD_BYTES)
    runs = np.zeros(len(hashes), np.uint64)
    for k in range(words):
        shifted = hashes[k:] if k else hashes
        runs[:len(shifted)] = mix64(runs[:len(shifted)] + shifted + np.uint64(k + 1))
    ends = np.cumsum(counts)
    out = []
    for start, end in zip((ends - counts).tolist(), ends.tolist(), strict=True):
        if end - start >= words:
            out.append(np.unique(runs[start:end - words + 1]))
        elif end > start:
            out.append(mix64(np.array([np.bitwise_xor.reduce(mix64(hashes[start:end] + np.arange(
                1, end - start + 1, dtype=np.uint64)))], np.uint64)))
        else:
            out.append(np.empty(0, np.uint64))
    return out


def _donors(bins: int, attempts: int = 64) -> np.ndarray:
    """For each bin, the bins it asks in turn when it is empty."""
    keys = np.arange(bins, dtype=np.uint64)[:, None] * np.uint64(attempts) + np.arange(attempts, dtype=np.uint64)
    return (mix64(keys + np.uint64(0x5851F42D4C957F2D)) % np.uint64(bins)).astype(np.int64)


def signature(shingles: np.ndarray, bins: int, donors: np.ndarray) -> np.ndarray:
    """The densified one-permutation signature of a non-empty set."""
    values = np.full(bins, EMPTY)
    np.minimum.at(values, (shingles % np.uint64(bins)).astype(np.int64), shingles // np.uint64(bins))
    empty = np.flatnonzero(values == EMPTY)
    if len(empty):
        filled = values != EMPTY
        usable = filled[donors[empty]]
        source = donors[empty, np.argmax(usable, axis=1)]
        none = ~usable.any(axis=1)
        source[none] = np.flatnonzero(filled)[0]
        values[empty] = values[source]
    return values


def sketch(documents: DataFrame, bins: int = BINS, band_rows: int = BAND_ROWS) -> DataFrame:
    """(doc_id, n_shingles, content, bands) of every row of ``documents``.

    ``content`` identifies the set of runs, ``bands`` holds one bucket number
    per band; both are null without words.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        donors = _donors(bins)
        for doc_ids, texts in in_slices(batches):
            sets = shingle_sets(texts)
            content, bands = [], []
            for shingles in sets:
                if not len(shingles):
                    content.append(None)
                    bands.append(None)
                    continue
                values = signature(shingles, bins, donors).reshape(-1, band_rows)
                key = np.arange(len(values), dtype=np.uint64)
                for k in range(band_rows):
                    key = mix64(key * np.uint64(31) + values[:, k])
                bands.append(key.view(np.int64))
                ranks = mix64(shingles + np.uint64(len(shingles)))
                content.append(np.array([np.add.reduce(ranks), np.bitwise_xor.reduce(ranks)], np.uint64).tobytes())
            yield pa.RecordBatch.from_arrays(
                [doc_ids, pa.array([len(s) for s in sets], pa.int64()), pa.array(content, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))], names=["doc_id", "n_shingles", "content", "bands"])

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, content binary, bands array<long>")


def full_sets(documents: DataFrame) -> DataFrame:
    """(doc_id, shingles) with the set of runs as packed 64-bit hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in in_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [doc_ids, pa.array([s.tobytes() for s in shingle_sets(texts)], pa.binary())],
                names=["doc_id", "shingles"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, shingles binary")


def confirm(pairs: DataFrame, sets: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """``pairs`` (a, b) plus ``linked``: whether 100 times the intersection of
    their full sets is at least ``min_percent`` times the union."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for a, b, left, right in in_slices(batches):
            linked = []
            for x, y in zip(left, right, strict=True):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = len(x) + len(y) - len(np.union1d(x, y))
                linked.append(100 * both >= min_percent * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([a, b, pa.array(linked, pa.bool_())], names=["a", "b", "linked"])

    joined = (
        pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left")), "a")
        .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right")), "b")
    )
    return joined.select("a", "b", "left", "right").mapInArrow(run, "a long, b long, linked boolean")


def _meetings(copies: DataFrame) -> DataFrame:
    """(doc_id, bucket, standing) for every bucket that several documents share.

    A document's standing is the number of documents in all its buckets. The
    least edited copy of a text has the highest, as it agrees with most others.
    """
    seen = copies.select(F.col("first_id").alias("doc_id"), F.posexplode("bands").alias("band", "bucket"))
    seen = seen.select("doc_id", F.xxhash64("band", "bucket").alias("bucket"))
    shared = materialise(seen.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "shared")
    standing = seen.join(shared, "bucket").groupBy("doc_id").agg(
        F.sum("n").alias("standing"), F.collect_list("bucket").alias("buckets"))
    return materialise(standing.select("doc_id", F.explode("buckets").alias("bucket"), "standing"), "meetings")


def _star_pairs(meetings: DataFrame, labels: DataFrame | None, turn: int) -> DataFrame:
    """Each document of a bucket paired with the bucket's centres.

    At ``turn`` 0 the document with the highest standing is the only centre.
    Later turns deal the documents into ``CENTRES_PER_ROUND`` parts, differently
    each time, and take the highest of each part. With ``labels`` (doc_id,
    component), buckets that lie in one component are done and pairs within a
    component are left out.
    """
    if labels is None:
        meetings = meetings.withColumn("component", F.col("doc_id"))
    else:
        meetings = materialise(
            meetings.join(labels, "doc_id", "left")
            .withColumn("component", F.coalesce("component", "doc_id")), "meetings")
    part = F.pmod(F.xxhash64("doc_id", F.lit(turn)), F.lit(CENTRES_PER_ROUND if turn else 1))
    highest = [F.max(F.when(part == k, F.struct("standing", "doc_id", "component")))
               for k in range(CENTRES_PER_ROUND if turn else 1)]
    centres = meetings.groupBy("bucket").agg(
        F.array(*highest).alias("centres"), F.min("component").alias("low"), F.max("component").alias("high"))
    centres = centres.where("low < high").select("bucket", F.explode("centres").alias("c")).where("c is not null")
    centres = materialise(centres.select("bucket", F.col("c.doc_id").alias("centre"),
                                         F.col("c.component").alias("other")), "centres")
    pairs = meetings.join(centres, "bucket").where("component != other")
    return pairs.select(F.least("doc_id", "centre").alias("a"), F.greatest("doc_id", "centre").alias("b")).distinct()


def _few(ids: DataFrame) -> DataFrame:
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def group_near_copies(documents: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``documents``.

    Documents are linked when their sets of five-word runs overlap by
    ``min_percent`` of the union or more; a component is all that links reach
    and is named after its smallest doc_id, which is kept. Documents without
    words, null texts included, are linked with nothing. Rows that repeat a
    doc_id with the same text stay or go together. ``doc_id`` is an integer; a
    row without one stands alone.
    """
    sketches = materialise(sketch(documents), "sketches")
    copies = (
        sketches.where("content is not null and doc_id is not null").groupBy("content")
        .agg(F.min("doc_id").alias("first_id"), F.min_by("bands", "doc_id").alias("bands"))
    )
    copies = materialise(copies, "representatives")
    meetings = _meetings(copies)

    links, tested, labels = None, None, None
    for turn in count():
        pairs = _star_pairs(meetings, labels, turn)
        if tested is not None:
            pairs = pairs.join(tested, ["a", "b"], "left_anti")
        pairs = materialise(pairs, "pairs")
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
        sets = full_sets(documents.join(_few(wanted), "doc_id", "left_semi")).dropDuplicates(["doc_id"])
        checked = materialise(confirm(pairs, materialise(sets, "sets"), min_percent), "checked")
        tested = checked.select("a", "b") if tested is None else tested.union(checked.select("a", "b"))
        found = checked.where("linked").select("a", "b")
        if found.isEmpty():
            break
        links = found if links is None else links.union(found)
        labels = connected_components(links).withColumnRenamed("node", "doc_id")

    groups = copies.select("content", "first_id")
    if labels is not None:
        groups = groups.join(labels.withColumnRenamed("doc_id", "first_id"), "first_id", "left")
        groups = groups.select("content", F.coalesce("component", "first_id").alias("component_id"))
    else:
        groups = groups.withColumnRenamed("first_id", "component_id")
    return (
        sketches.join(materialise(groups, "groups"), "content", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def find_near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's group of near copies and whether the document is kept."""
    return group_near_copies(read_table(spark, source_dir, "documents"))


def drop_near_copies(docs: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """``docs`` with one row of each group of near copies, columns unchanged.

    The row with the smallest doc_id stays. Rows are told apart by a key of their
    own, since doc_ids may be missing, repeated or shared by different texts.
    """
    rows = with_row_keys(docs)
    groups = group_near_copies(rows.select(F.col("__row").alias("doc_id"), "text"), min_percent)
    groups = materialise(groups.select(F.col("doc_id").alias("__row"), "component_id"), "row-groups")
    shared = groups.groupBy("component_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("component_id")
    copies = materialise(groups.join(_few(materialise(shared, "shared-groups")), "component_id", "left_semi")
                         .join(rows.select("__row", "doc_id"), "__row"), "copies")
    kept = copies.groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "__row"))["__row"].alias("__row"))
    gone = materialise(copies.join(_few(materialise(kept, "kept-rows")), "__row", "left_anti").select("__row"), "gone")
    return rows.join(_few(gone), "__row", "left_anti").select(*docs.columns)
