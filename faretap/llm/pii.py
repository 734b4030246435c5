"""Personal data in texts: fixed patterns plus identifiers found by their context.

E-mail addresses, IP addresses, card and phone numbers are matched by pattern
and checked. They then serve as seeds: what stands before a seed and the
seed's shape form a lexical pattern ("mail", "a@a.a"), and a pattern that mostly
introduces known identifiers is trusted to introduce others. A string that a
trusted pattern reveals counts as known from then on, so it can make further
patterns trusted. Patterns and the strings they introduce form a graph over the
whole corpus, scored in rounds until no more patterns become trusted: a pattern by
the share of its strings that are known, a string by whether a trusted pattern
introduces it. Strings that only trusted patterns reveal become spans of kind ``id``.

All of it is built-in functions, joins and aggregates. One pass over the texts
keeps only spans and candidate strings; the graph works on those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faretap.llm.common import let, materialise, null_safe_key, read_table

# Each pattern starts only where a match can start, and never gives back what it
# has taken, so long runs of digits or letters cost linear time.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?+[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IP_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

KINDS = ("email", "ip", "card", "phone", "id")
# A string of six or more characters with a digit or @ in it.
CANDIDATE = r"(?<![A-Za-z0-9@._%+/-])(?=[A-Za-z._%+/-]*+[0-9@])[A-Za-z0-9@._%+/-]{6,}+"
CONTEXT_CHARS = 60

# A pattern is trusted when so many different known strings follow it and so large a
# share of all strings it introduces is known.
MIN_KNOWN = 3
MIN_SHARE = 0.6
SUM_CHUNK = 256


def _running(values: Column) -> Column:
    """0 followed by the running totals of ``values``."""
    return F.aggregate(values, F.array(F.lit(0)), lambda acc, x: F.concat(acc, F.array(F.element_at(acc, -1) + x)))


def running_totals(values: Column) -> Column:
    """The sum of all elements before each element of ``values``.

    Appending to an array copies it, so totals are built in chunks and the
    chunks then shifted; a text with very many matches stays fast.
    """
    def shifted(chunks: Column) -> Column:
        totals = F.transform(chunks, lambda c: F.element_at(c, -1))
        return F.flatten(F.zip_with(chunks, F.slice(_running(totals), 1, F.size(chunks)),
                                    lambda c, start: F.transform(F.slice(c, 1, F.size(c) - 1), lambda x: x + start)))

    return let(values, lambda v: let(
        F.transform(F.sequence(F.lit(0), F.floor((F.size(v) - 1) / SUM_CHUNK).cast("int")),
                    lambda k: _running(F.slice(v, k * SUM_CHUNK + 1, SUM_CHUNK))), shifted))


def matches(text: Column, pattern: str) -> Column:
    """(start, end, found, before) of each match of ``pattern`` in ``text``, in
    code points; ``before`` is what stands between it and the previous match."""
    def located(found: Column) -> Column:
        return let(F.slice(F.split(text, pattern, -1), 1, F.size(found)), lambda gaps: let(
            running_totals(F.zip_with(gaps, found, lambda g, f: F.length(g) + F.length(f))),
            lambda at: F.transform(found, lambda f, i: let(F.get(at, i) + F.length(F.get(gaps, i)), lambda start: F.struct(
                start.alias("start"), (start + F.length(f)).alias("end"), f.alias("found"),
                F.substring(F.get(gaps, i), -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"))))))

    none = F.array().cast("array<struct<start:int,end:int,found:string,before:string>>")
    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
               lambda found: F.when(F.size(found) > 0, located(found)).otherwise(none))


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _is_ip(found: Column) -> Column:
    return found.rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$")


def _is_card(found: Column) -> Column:
    return let(_digits(found), lambda d: F.length(d).between(12, 19) & F.call_function("luhn_check", d))


def _is_phone(found: Column) -> Column:
    return F.length(_digits(found)).between(9, 15)


def fixed_spans(text: Column) -> Column:
    """(start, kind, end) of the e-mail, IP, card and phone spans of ``text``,
    ``kind`` being the position in ``KINDS``, in order."""
    def spans(pattern: str, kind: int, sign: str, valid=None) -> Column:
        found = matches(text, pattern)
        if valid is not None:
            found = F.filter(found, lambda m: valid(m["found"]))
        made = F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end")))
        none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
        return F.when(text.rlike(sign), made).otherwise(none)

    return F.array_sort(F.concat(spans(EMAIL, 0, "@"), spans(IP, 1, r"[0-9]\.[0-9]", _is_ip),
                                 spans(CARD, 2, "[0-9]", _is_card), spans(PHONE, 3, r"\+[0-9]", _is_phone)))


def span_list(spans: Column) -> Column:
    """``spans`` as ``kind:start:end``, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def _patterns(candidate: Column) -> Column:
    """The lexical patterns of a candidate: one and two words before it with its
    shape, and two words before it with only whether it holds letters. Without a
    word before it there is none."""
    shape = F.regexp_replace(F.regexp_replace(candidate["found"], "[0-9]+", "9"), "[A-Za-z]+", "a")
    loose = F.when(candidate["found"].rlike("[A-Za-z]"), "with letters").otherwise("without letters")
    words = F.filter(F.split(F.lower(candidate["before"]), r"[^\p{L}]+", -1), lambda w: w != "")
    kinds = F.array(*[F.struct(F.lit(n).alias("n"), form.alias("form")) for n, form in ((1, shape), (2, shape), (2, loose))])
    return let(words, lambda w: F.transform(
        F.filter(kinds, lambda k: F.size(w) >= k["n"]), lambda k: F.concat_ws(" ", F.slice(w, -k["n"], k["n"]), k["form"])))


def trusted_patterns(edges: DataFrame, min_known: int = MIN_KNOWN, min_share: float = MIN_SHARE) -> DataFrame:
    """The patterns of ``edges`` (pattern, found, seed) that introduce known
    identifiers. What is known or trusted stays so, so the rounds end."""
    known = edges.groupBy("found").agg(F.max("seed").alias("known"))
    trusted = -1
    while True:
        scored = edges.join(known, "found").groupBy("pattern").agg(
            F.avg(F.col("known").cast("int")).alias("share"), F.count_if("known").alias("known"))
        patterns = materialise(
            scored.where((F.col("share") >= min_share) & (F.col("known") >= min_known)).select("pattern"), "trusted-patterns")
        before, trusted = trusted, patterns.count()
        if trusted == before:
            return patterns
        known = edges.join(patterns.withColumn("trusted", F.lit(True)), "pattern", "left").groupBy("found").agg(
            F.max(F.col("seed") | F.coalesce("trusted", F.lit(False))).alias("known"))


def find(documents: DataFrame) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text): its spans of personal data.

    Returns doc_id, the sorted ``base`` spans and ``spans`` with the discovered
    ones as well. Null texts count as empty; repeated rows get equal results.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    scanned = documents.select("doc_id", text.alias("text"))
    scanned = scanned.select("doc_id", F.xxhash64("text").alias("__text"), fixed_spans(F.col("text")).alias("base"),
                             F.when(F.col("text").rlike("[0-9@]"), matches(F.col("text"), CANDIDATE)).alias("__candidates"))
    scanned = materialise(scanned, "identifier-spans")
    overlaps = F.exists("base", lambda s: (s["start"] < F.col("c.end")) & (s["end"] > F.col("c.start")))
    candidates = (
        scanned.select("doc_id", "__text", "base", F.explode("__candidates").alias("c"))
        .select("doc_id", "__text", "c", overlaps.alias("seed"), F.explode(_patterns(F.col("c"))).alias("pattern"))
    )
    edges = materialise(
        candidates.groupBy("pattern", F.xxhash64("c.found").alias("found")).agg(F.max("seed").alias("seed")), "identifier-graph")
    found = (
        candidates.where("not seed").join(trusted_patterns(edges), "pattern")
        .groupBy(*[k.alias(f"__k{i}") for i, k in enumerate(null_safe_key("doc_id"))], F.col("__text").alias("__match"))
        .agg(F.collect_set(F.struct(F.col("c.start").alias("start"), F.lit(KINDS.index("id")).alias("kind"),
                                    F.col("c.end").alias("end"))).alias("more"))
    )
    keys = null_safe_key("doc_id")
    joined = scanned.join(found, (keys[0] == F.col("__k0")) & (keys[1] == F.col("__k1"))
                          & (F.col("__text") == F.col("__match")), "left")
    return joined.select("doc_id", "base", F.when(F.col("more").isNull(), F.col("base")).otherwise(
        F.array_sort(F.concat("base", F.coalesce("more", F.col("base"))))).alias("spans"))


def find_in_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The personal data in every document."""
    found = find(read_table(spark, source_dir, "documents").select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[count(k) for k in KINDS[:4]], F.sha2(span_list(F.col("base")), 256).alias("base_sha256"),
                        span_list(F.col("spans")).alias("spans"))
