"""License scans: which license notices a document carries.

Fixed phrases are found where their words stand consecutively. Reworded notices
are found by an exact set-similarity join of passages with notice templates: a
passage is a run of words, across line breaks, of ``PASSAGE`` times the
template's length, and matches when it holds at least ``CONTAINMENT`` of its
distinct words. Short notices of different licenses differ by a word or two, so
there the words that name the license are needed too. Where several versions of a
license match in one place, the one that shares most words counts.

The join filters before it compares. A text is cut into overlapping blocks, so
that every passage lies whole in the block where it starts. Template words are
ordered by how many documents hold them, rarest first. A block with a match must
hold one of a template's first few (its prefix) and enough of its words in all.
Only in what is left are the passages compared, so the result is that of
comparing everything.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faretap.llm.common import let, materialise, null_safe_key, read_table

SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
CONTAINMENT = 0.75
# Room for words that a notice adds to its template.
PASSAGE = 2
# Passages that start so many words apart or less are one place.
PLACE_WORDS = 8

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Label and wording of common notices, and the words that tell a short one from others.
NOTICES = (
    ("agpl-3", "licensed under the gnu affero general public license version 3", "affero 3"),
    ("apache-2", "licensed under the apache license version 2 0", "apache 2"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", ""),
    ("bsl-1", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software "
              "and accompanying documentation covered by this license", "organization accompanying"),
    ("cc-by", "licensed under the creative commons attribution 4 0 international license", "commons attribution"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-nc", "licensed under the creative commons attribution noncommercial 4 0 international license",
     "commons attribution noncommercial"),
    ("cc-by-sa", "licensed under the creative commons attribution sharealike 4 0 international license",
     "commons attribution sharealike"),
    ("cc0", "dedicated to the public domain under the cc0 1 0 universal dedication", "cc0"),
    ("gpl-2", "licensed under the gnu general public license version 2", "gnu general public 2"),
    ("gpl-3", "licensed under the gnu general public license version 3", "gnu general public 3"),
    ("lgpl-2", "licensed under the gnu lesser general public license version 2 1", "lesser 2"),
    ("lgpl-3", "licensed under the gnu lesser general public license version 3", "lesser 3"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", ""),
    ("mit", "released under the mit license", "released mit license"),
    ("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla 2"),
)
# Licenses whose notices hold most words of another's.
FAMILIES = {"agpl-3": "gnu", "gpl-2": "gnu", "gpl-3": "gnu", "lgpl-2": "gnu", "lgpl-3": "gnu",
            "cc-by": "cc", "cc-by-nc": "cc", "cc-by-sa": "cc", "bsl-1": "grant", "mit": "grant"}


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and everything else unchanged."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _padded_words(text: Column) -> Column:
    """The words of ``text`` with an empty first or last piece where it starts
    or ends with a separator."""
    return F.split(text, SEPARATORS, -1)


def _places(words: Column, phrase: str) -> Column:
    """The word positions at which ``phrase`` starts."""
    parts = phrase.split(" ")
    return F.filter(
        F.sequence(F.lit(0), F.greatest(F.size(words) - len(parts), F.lit(0))),
        lambda i: F.coalesce(reduce(lambda a, b: a & b, [F.get(words, i + k) == part for k, part in enumerate(parts)]), F.lit(False)))


def _needed(words: int, containment: float) -> int:
    """The least number of ``words`` that is a share of ``containment`` or more."""
    return math.ceil(containment * words - 1e-9)


def template_index(notices: tuple, frequency: dict[str, int], containment: float) -> list[tuple]:
    """(word, label, family, words, names, needed, span) for each prefix word of each notice.

    ``needed`` is the least overlap that reaches ``containment``; ``span`` is the
    length of a passage.
    """
    rows = []
    for label, notice, names in notices:
        words = sorted(set(notice.split(" ")), key=lambda w: (frequency.get(w, 0), w))
        needed = _needed(len(words), containment)
        for word in words[: len(words) - needed + 1]:
            rows.append((word, label, FAMILIES.get(label, label), words, names.split(), needed,
                         PASSAGE * len(notice.split(" "))))
    return rows


def _blocks(words: Column, reach: int) -> Column:
    """``words`` in blocks that start every ``reach`` words and are twice as long."""
    last = F.floor((F.greatest(F.size(words), F.lit(1)) - 1) / reach).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda k: F.slice(words, k * reach + 1, 2 * reach))


def _passages(common: Column, names: Column, block: Column, span: Column, reach: int) -> Column:
    """(start, shared) of the passages of ``span`` words that start with a word of
    ``common`` in the first ``reach`` words of ``block`` and hold all ``names``."""
    starts = F.filter(F.sequence(F.lit(0), F.least(F.size(block), F.lit(reach)) - 1),
                      lambda i: F.array_contains(common, F.get(block, i)))
    passages = F.transform(starts, lambda i: let(F.slice(block, i + 1, span), lambda p: F.struct(
        i.alias("start"), F.when(F.size(F.array_except(names, p)) == 0, F.size(F.array_intersect(common, p))).alias("shared"))))
    return F.filter(passages, lambda p: p["shared"].isNotNull())


def scan(documents: DataFrame, notices: tuple = NOTICES, phrases: dict[str, str] = PHRASES,
         containment: float = CONTAINMENT) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text) with its license labels.

    Adds n_words, n_base (places of a fixed phrase), first_word and last_word
    (their smallest and largest start), base_labels, labels and score (the
    highest containment found, 1 for a fixed phrase). Null texts count as
    empty. Repeated rows get equal results.
    """
    spark = documents.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    wordings = [(notice, names, containment) for _, notice, names in notices] + [(phrase, phrase, 1.0) for phrase in phrases]
    vocabulary = F.array(*[F.lit(w) for w in sorted({w for wording, _, _ in wordings for w in wording.split(" ")})])

    def may_match(held: Column) -> Column:
        """Whether the document as a whole holds enough words of some wording."""
        return reduce(lambda a, b: a | b, [
            reduce(lambda a, b: a & b, [F.array_contains(held, name) for name in names.split()], F.lit(True))
            & (F.size(F.array_intersect(F.array(*[F.lit(w) for w in words]), held)) >= _needed(len(words), share))
            for words, names, share in ((sorted(set(wording.split(" "))), names, share) for wording, names, share in wordings)])

    split = documents.select("doc_id", text.alias("text"), _padded_words(F.lower(text)).alias("__words"))
    held = split.select(
        "doc_id", "text", F.array_intersect(vocabulary, F.col("__words")).alias("__held"),
        (F.size("__words") - (F.get("__words", F.lit(0)) == "").cast("int")
         - ((F.size("__words") > 1) & (F.element_at("__words", -1) == "")).cast("int")).cast("long").alias("n_words"))
    counted = materialise(
        held.select("doc_id", F.xxhash64("text").alias("__text"), "n_words", "__held",
                    F.when(may_match(F.col("__held")), lower_ascii(F.col("text"))).alias("__lower")), "license-words")

    words = counted.select(F.explode("__held").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    index = template_index(notices, {r["word"]: r["n"] for r in words.collect()}, containment)
    prefixes = sorted({row[0] for row in index})
    templates = F.broadcast(spark.createDataFrame(
        index, "word string, label string, family string, template array<string>, names array<string>, needed int, span int"))
    reach = max(row[-1] for row in index)

    def inner_words(text: Column) -> Column:
        return F.array_remove(_padded_words(text), "")

    def places(words: Column) -> Column:
        def labelled(phrase: str, label: str) -> Column:
            return F.transform(_places(words, phrase), lambda i: F.struct(i.alias("at"), F.lit(label).alias("label")))

        return F.concat(*[labelled(phrase, label) for phrase, label in phrases.items()])

    blocks = counted.where("__lower is not null").select(
        "doc_id", "__text", F.posexplode(let(inner_words(F.col("__lower")), lambda w: _blocks(w, reach))).alias("at", "block"))
    counted = counted.select("doc_id", "__text", "n_words",
                             F.when(F.col("__lower").isNotNull(), let(inner_words(F.col("__lower")), places)).alias("__base"))
    prefix = F.array(*[F.lit(w) for w in prefixes])
    candidates = (
        blocks.select("*", F.explode(F.array_intersect(prefix, F.col("block"))).alias("word")).join(templates, "word")
        .withColumn("common", F.array_intersect("template", "block"))
        # A block meets a template once, through the rarest word they share.
        .where((F.size("common") >= F.col("needed")) & (F.get("common", F.lit(0)) == F.col("word")))
    )
    place = Window.partitionBy("doc_id", "__text", "family").orderBy("start").rangeBetween(-PLACE_WORDS, PLACE_WORDS)
    matched = (
        candidates.select("*", F.explode(_passages(F.col("common"), F.col("names"), F.col("block"), F.col("span"), reach)).alias("p"))
        .where("p.shared >= needed")
        .select("doc_id", "__text", "family", "label", "template", (F.col("at") * reach + F.col("p.start")).alias("start"),
                F.col("p.shared").alias("shared"))
        .withColumn("most", F.max("shared").over(place)).where("shared = most")
        .groupBy("doc_id", "__text")
        .agg(F.collect_set("label").alias("found"), F.max(F.col("shared") / F.size("template")).alias("contained"))
        .select(*[k.alias(f"__k{i}") for i, k in enumerate(null_safe_key("doc_id"))],
                F.col("__text").alias("__match"), "found", "contained")
    )
    keys = null_safe_key("doc_id")
    joined = counted.join(matched, (keys[0] == F.col("__k0")) & (keys[1] == F.col("__k1"))
                          & (F.col("__text") == F.col("__match")), "left")
    none = F.array().cast("array<string>")
    at = F.transform("__base", lambda p: p["at"])
    base = F.coalesce(F.array_distinct(F.transform("__base", lambda p: p["label"])), none)
    return joined.select(
        "doc_id", "n_words", F.coalesce(F.size("__base"), F.lit(0)).cast("long").alias("n_base"),
        F.array_min(at).cast("long").alias("first_word"), F.array_max(at).cast("long").alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, F.coalesce("found", none))), ",").alias("labels"),
        F.when(F.size(base) > 0, F.lit(1.0)).otherwise(F.coalesce("contained", F.lit(0.0))).alias("score"),
    )


def scan_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's license labels."""
    return scan(read_table(spark, source_dir, "documents").select("doc_id", "text"))
