"""Deduplication, mixing, packing, archives and shards on small made-up tables."""

import collections
import gzip
import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from faretap.llm import exact_dedup, mixing, near_dedup, packing, shards, warc
from faretap.llm.common import materialise, word_count
from faretap.llm.components import connected_components
from faretap.llm.tokens import vocabulary_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed, words):
    rng = random.Random(seed)
    return " ".join(rng.choice(["sun", "moon", "star", "rain", "wind", "tree", "leaf", "root"]) + str(rng.randrange(50))
                    for _ in range(words))


# --- exact copies ---

@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda text: F.lit("all clash")], ids=["sha256", "clashing"])
def test_exact_copies(documents, digest):
    texts = ["a", "b", "a", None, "", "a ", "A", "long " * 50_000, "long " * 50_000]
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.group_copies(documents(texts), digest).collect()}
    groups = collections.defaultdict(list)
    for i, t in enumerate(texts):
        groups[t or ""].append(i)
    assert got == {i: (max(groups[t or ""]), len(groups[t or ""]), i == max(groups[t or ""])) for i, t in enumerate(texts)}


def test_exact_copies_across_deliveries(documents, scratch):
    state = f"{scratch}/state"
    exact_dedup.group_copies(documents(["a", "b"]), state_dir=state).collect()
    second = {r.doc_id: (r.keep_id, r.group_size) for r in
              exact_dedup.group_copies(documents(["b", "c"], first_id=10), state_dir=state).collect()}
    assert second == {10: (10, 2), 11: (11, 1)}


def test_repeated_delivery_counts_once(documents, scratch, monkeypatch):
    def stopped(*args):
        raise RuntimeError("stopped after the delivery was written")

    def deliver(texts, first_id, name):
        found = exact_dedup.group_copies(documents(texts, first_id=first_id), state_dir=f"{scratch}/state", delivery=name)
        return {r.doc_id: (r.keep_id, r.group_size) for r in found.collect()}

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(exact_dedup, "_update_state", stopped)
        deliver(["a", "b"], 0, "2026-05-01")
    for _ in range(2):
        assert deliver(["a", "b"], 0, "2026-05-01") == {0: (0, 1), 1: (1, 1)}
    assert deliver(["b", "c"], 10, "2026-05-02") == {10: (10, 2), 11: (11, 1)}


def test_earlier_texts_are_compared_in_full(spark, documents, scratch):
    """The digest is made to clash for all texts of one length."""
    def length(text):
        return F.length(text).cast("string")

    documents(["aa", "bb", "c"]).write.parquet(f"{scratch}/first day")
    first = spark.read.parquet(f"{scratch}/first day")
    exact_dedup.group_copies(first, length, f"{scratch}/state", "01").collect()
    second = exact_dedup.group_copies(documents(["bb", "dd", "eee"], first_id=10), length, f"{scratch}/state", "02")
    assert {r.doc_id: (r.keep_id, r.group_size) for r in second.collect()} == {10: (10, 2), 11: (11, 1), 12: (12, 1)}


def test_dropping_copies_keeps_columns(documents):
    table = documents(["a", "a", "b"]).withColumn("digest", F.lit(1)).withColumn("kept", F.lit(2))
    left = exact_dedup.drop_copies(table)
    assert left.columns == table.columns and {r.doc_id for r in left.collect()} == {1, 2}
    assert exact_dedup.drop_copies(table.limit(0)).count() == 0


@pytest.mark.parametrize("drop", [exact_dedup.drop_copies, near_dedup.drop_near_copies], ids=["exact", "near"])
def test_one_row_of_each_text_stays_whatever_its_id(spark, drop):
    a, b, c, d = (prose(i, 60) for i in range(4))
    rows = [(5, a), (5, b), (7, b), (8, c), (8, c), (None, d), (None, d), (None, a)]
    left = drop(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(r.text for r in left.collect()) == sorted([a, b, c, d])


# --- near copies ---

def runs(text):
    words = WORD.findall((text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) > 4 else ({tuple(words)} if words else set())


def test_near_copies_equal_comparing_all_pairs(documents):
    base = [prose(i, 120).split() for i in range(6)]
    rng = random.Random(3)
    texts = [None, "", " ", "tiny text", "TINY  text", "one two three four five six"]
    for words in base:
        for changes in (0, 1, 2, 3, 5, 8):
            copy = list(words)
            for at in rng.sample(range(120), changes):
                copy[at] = f"new{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    sets = [runs(t) for t in texts]
    component = list(range(len(texts)))
    for _ in texts:
        for a, b in itertools.combinations(range(len(texts)), 2):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 85 * len(sets[a] | sets[b]):
                component[a] = component[b] = min(component[a], component[b])
    got = {r.doc_id: r for r in near_dedup.group_near_copies(documents(texts)).collect()}
    assert [got[i].component_id for i in range(len(texts))] == component
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_near_copies_of_nothing(documents):
    table = documents(["a"]).limit(0)
    assert near_dedup.group_near_copies(table).count() == 0
    assert near_dedup.drop_near_copies(table).columns == table.columns


def test_pipeline_drops_copies_that_share_four_fifths(spark, documents):
    words = prose(1, 120).split()
    edited = [*words[:40], "new", *words[41:80], "newer", *words[81:]]
    a, b = runs(" ".join(words)), runs(" ".join(edited))
    assert 0.80 < len(a & b) / len(a | b) < 0.85
    table = documents([" ".join(words), " ".join(edited), prose(2, 120)])
    assert {r.doc_id for r in corpus_pipeline.near_copies(spark, table, "").collect()} == {0, 2}
    assert near_dedup.drop_near_copies(table).count() == 3


def test_signature_agreement_estimates_overlap():
    rng = np.random.default_rng(1)
    donors = near_dedup._donors(near_dedup.BINS)
    for size in (7, 40, 2000):
        same = []
        for _ in range(60):
            pool = rng.integers(0, 2**63, size + size // 7, dtype=np.uint64)
            a, b = (near_dedup.signature(np.sort(s), near_dedup.BINS, donors) for s in (pool[:size], pool))
            same.append((a == b).mean())
        assert abs(np.mean(same) - size / (size + size // 7)) < 0.04


def test_components_of_chain_star_and_loop(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, k) for k in range(101, 130)] + [(200, 200), (101, 100)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {**{i: 0 for i in range(21)}, **{i: 100 for i in range(100, 130)}, 200: 200}


# --- mixing ---

def plain_targets(sizes, weights, share, epochs):
    """Clamp and reshare until no source is above its limit."""
    budget, full = sum(sizes.values()) * share, {}
    while True:
        rest = {s: w for s, w in weights.items() if s not in full}
        left = budget - sum(full.values())
        target = {s: left * w / sum(rest.values()) for s, w in rest.items()}
        over = {s: epochs * sizes[s] for s in target if target[s] > epochs * sizes[s]}
        if not over:
            return full | target
        full |= over


def test_mix_meets_targets(documents):
    table = documents([None])
    for k, n in enumerate([300, 40, 90, 10, 200]):
        source = None if k == 4 else f"s{k}"
        table = table.union(documents([prose(1000 * k + i, 1 + i % 60) for i in range(n)], source=source, first_id=1 + 1000 * k))
    table = table.withColumn("size", F.lit("clash"))
    got = mixing.mix(table, word_count(F.col("text"))).collect()
    assert len(got) == table.count()
    sizes, taken, target = collections.Counter(), collections.Counter(), {}
    for r in got:
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.repeats
        target[r.source] = r.target
        assert r.repeats <= mixing.MAX_EPOCHS
    order = sorted((s for s in sizes if s is not None)) + [None]
    weights = {s: mixing.WEIGHT_CYCLE[i % 3] for i, s in enumerate(order)}
    expected = plain_targets(sizes, weights, mixing.BUDGET_SHARE, mixing.MAX_EPOCHS)
    for s in sizes:
        assert abs(target[s] - expected[s]) < 1e-6 * (1 + expected[s])
        assert abs(taken[s] - target[s]) <= 30
    again = {(r.doc_id, r.repeats) for r in mixing.mix(table, word_count(F.col("text"))).collect()}
    assert again == {(r.doc_id, r.repeats) for r in got}
    assert mixing.mix(table.limit(0), word_count(F.col("text"))).count() == 0


# --- packing ---

def fewest(lengths, capacity):
    """The fewest bins, by trying every placement."""
    best = len(lengths)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(lengths):
            best = len(rooms)
            return
        for k in range(len(rooms)):
            if rooms[k] >= lengths[i]:
                place(i + 1, [*rooms[:k], rooms[k] - lengths[i], *rooms[k + 1:]])
        place(i + 1, [*rooms, capacity - lengths[i]])

    place(0, [])
    return best


def test_bin_completion_finds_the_fewest_sequences():
    rng = random.Random(5)
    for _ in range(150):
        lengths = [rng.randint(1, 20) for _ in range(rng.randint(0, 8))]
        bins = packing.complete_bins(lengths, 20)
        assert sorted(itertools.chain(*bins)) == sorted(lengths)
        assert all(sum(b) <= 20 for b in bins) and len(bins) == fewest(lengths, 20)
    hard = [6, 6, 6, 4, 4, 4, 5, 5, 5, 5, 3, 3, 4]  # 60 in all; the first solution wastes a sequence
    assert len(packing.complete_bins(hard, 15)) == 4


def test_bin_completion_finishes_in_large_blocks():
    lengths = [1032, 528, 520, 496, 496] * 3_000
    packed = packing.complete_bins(lengths, 2048)
    assert sorted(n for sequence in packed for n in sequence) == sorted(lengths)
    assert max(map(sum, packed)) <= 2048 and len(packed) < len(packing.best_fit_decreasing(lengths, 2048))


def test_packed_pieces_hold_the_tokenizer_ids(documents):
    texts = [None, "", "It's 10 o'clock, isn't it?", "Ünïcode and \x7f marks <|endoftext|>.", prose(1, 900), prose(2, 4000), "a," * 500]
    tokenizer = Tokenizer.from_file(vocabulary_path())
    tokenizer.encode_special_tokens = True
    expected = []
    for i, t in enumerate(texts):
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]
        for k, start in enumerate(range(0, len(ids), 2048)):
            piece = ids[start:start + 2048]
            expected.append((i, k, start, len(piece), zlib.crc32(np.array(piece, "<u4").tobytes())))
    got = packing.pack(documents(texts)).collect()
    assert sorted(tuple(r)[:5] for r in got) == expected
    places = collections.defaultdict(list)
    for r in got:
        places[r.sequence_id].append((r.offset, r.length))
    for pieces in places.values():
        ends = [0, *itertools.accumulate(n for _, n in sorted(pieces))]
        assert [o for o, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 2048


# --- archives ---

def test_arc_versions_convert_and_read_back(spark, scratch):
    page = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n<p>URL WARC/1.1\r\n\r\n</p>\n\xff\x00"
    one = b"1 0 Test\nURL IP-address Archive-date Content-type Archive-length\n"
    two = b"2 0 Test\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"
    archives = [
        ("a.arc", b"filedesc://a.arc 0.0.0.0 20260501 text/plain %d\n%s\n" % (len(one), one)
         + b"http://x/1 1.2.3.4 20260501083000 text/html %d\n%s\n" % (len(page), page)
         + b"http://x/2 1.2.3.4 20260501083001 text/html 0\n\n"),
        ("b.arc", b"filedesc://b.arc 0.0.0.0 20260502 text/plain 200 - - 0 b.arc %d\n%s\n" % (len(two), two)
         + b"http://x/3 1.2.3.4 20260502 text/html 200 - - 0 b.arc %d\n%s\n" % (len(page), page)),
        ("empty.arc", None),
    ]
    records = warc.read_arc(spark.createDataFrame(archives, "path string, content binary"))
    path = f"{scratch}/warc"
    warc.write_warc(warc.mark_revisits(records, F.col("uri")), path)
    got = {r.uri: r for r in warc.resolve_revisits(warc.read_warc(spark, path)).collect()}
    body = page.split(b"\r\n\r\n", 1)[1]
    assert [got[f"http://x/{i}"].record_type for i in (1, 2, 3)] == ["response", "response", "revisit"]
    assert got["http://x/1"].payload_bytes == len(body) and got["http://x/2"].payload_bytes == 0
    assert got["http://x/1"].payload_digest == got["http://x/3"].payload_digest == warc.sha1_base32(body)
    assert got["http://x/3"].response.uri == "http://x/1" and got["http://x/3"].date == "2026-05-02T00:00:00Z"
    assert len({r.record_id for r in got.values()}) == 3


# --- shards ---

def test_permutation_is_one_to_one_and_keyed():
    for size in (1, 2, 5, 64, 1000):
        orders = [shards.permute(np.arange(size), size, key).tolist() for key in (1, 2)]
        assert all(sorted(o) == list(range(size)) for o in orders)
        assert size < 64 or orders[0] != orders[1]


def test_shards_give_every_document_back(spark, documents, scratch):
    texts = [prose(i, 30 * i) for i in range(40)] + [None, ""]
    table = documents(texts).repartition(3)
    ordered = shards.in_training_order(materialise(shards.sequences(table), "sequences"))
    path = f"{scratch}/shards"
    shards.write_shards(ordered, path, per_shard=7)
    files = {}
    for folder, _, names in os.walk(path):
        for name in names:
            if name.startswith("part-"):
                files[int(folder.rsplit("=", 1)[1])] = np.fromfile(f"{folder}/{name}", "<u2").reshape(-1, shards.SEQUENCE_TOKENS)
    places = ordered.collect()
    assert sorted(r.slot for r in places) == list(range(len(places))) and sum(map(len, files.values())) == len(places)
    found = collections.defaultdict(list)
    for r in sorted(places, key=lambda r: (r.block, r.number)):
        record = files[r.slot // 7][r.slot % 7]
        assert zlib.crc32(record.tobytes()) == r.ids_crc32 and record[-1] == 0
        found[r.block] += record[:r.n_tokens].tolist()
    tokenizer = Tokenizer.from_file(vocabulary_path())
    expected = sorted(" ".join(map(str, tokenizer.encode(t or "", add_special_tokens=False).ids)) for t in texts)
    got = []
    for run in found.values():
        ends = [-1, *[i for i, t in enumerate(run) if t == 0]]
        got += [" ".join(map(str, run[a + 1:b])) for a, b in itertools.pairwise(ends)]
    assert sorted(got) == expected


# --- the pipeline ---

def test_pipeline_stages_keep_their_promises(spark, documents, scratch):
    good = [" ".join(f"{w} of the" for w in prose(i, 40).split()) for i in range(12)]
    texts = [*good, good[0], good[1] + " indeed", "too short", None]
    docs = documents(texts)
    sizes = []
    for name, stage in corpus_pipeline.STAGES:
        path = f"{scratch}/{name.replace(' ', '-')}"
        stage(spark, docs, scratch).write.parquet(path)
        if name != corpus_pipeline.STAGES[-1][0]:
            assert spark.read.parquet(path).columns == docs.columns
        docs = spark.read.parquet(path)
        sizes.append(docs.select("doc_id").distinct().count())
    assert sizes[:3] == [14, 13, 12] and "sequence_id" in docs.columns


def test_mix_keeps_columns_of_any_name(spark, documents):
    table = documents(["one two three"] * 40, source="a")
    for name in ("weight", "taken", "whole", "size", "target", "repeats", "row", "words"):
        table = table.withColumn(name, F.lit(f"mine {name}"))
    got = mixing.repeat_documents(spark, table)
    assert got.columns == table.columns
    rows = got.collect()
    assert len(rows) > 40 and all(r[name] == f"mine {name}" for r in rows for name in ("weight", "taken", "size", "row"))


def test_arc_headers_with_spaces_and_compressed_archives():
    """A made-up archive with a type that holds a space, and a record without one field."""
    version = b"1 0 Made up\n"
    content = b"filedesc://a.arc 0.0.0.0 20260501000000 text/plain %d\n%s\n" % (len(version), version)
    content += b"http://a.b/c d 1.2.3.4 20260501083000 text/html; charset=utf-8 5\nhello\n"
    content += b"http://bad.b/ 20260501083000 3\nbad\nnot a header\nhttp://e.f/ 1.2.3.4 20260501 text/html 2\nok\n"
    expected = [("http://a.b/c d", "text/html; charset=utf-8", b"hello"), ("http://e.f/", "text/html", b"ok")]
    for archive in (content, gzip.compress(content), gzip.compress(content[:70]) + gzip.compress(content[70:])):
        assert [(h["url"], h["type"], block) for _, h, block in warc.arc_records(archive)] == expected
