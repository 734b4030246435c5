"""Quality rules over whole documents, as one projection of built-in functions.

The measures of a text (lengths, symbols, repeated lines and phrases, stop
words) and the rule table are compiled into a single select without a shuffle,
so a document is read once and judged where it lies.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faretap.llm.common import WORD_PATTERN, let, read_table, words_of

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
WINDOW_WORDS = 3

# Common short words of the corpus languages. Prose holds several of them.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "that", "is", "for", "it", "with",
    "der", "die", "das", "und", "von", "zu", "den", "mit", "ist", "ein",
    "le", "la", "les", "de", "des", "et", "un", "une", "est", "que",
    "el", "los", "las", "en", "y", "por", "con", "para", "una", "se",
)

# (measure, smallest, largest): a document outside any range is rejected.
RULES: tuple[tuple[str, float | None, float | None], ...] = (
    ("mean_word_chars", 2.0, 20.0),
    ("symbols_per_word", None, 0.1),
    ("exclamations_per_word", None, 0.2),
    ("duplicate_line_share", None, 0.5),
    ("stop_words", 2.0, None),
)


def with_measures(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``documents`` plus the raw measures of ``text``; null text counts as empty.

    ``n_repeat_words`` counts the words inside runs of ``window`` words that
    occur twice or more. Every run becomes a 64-bit hash. Only where some hash
    repeats are the low bits replaced by the run's position and the plain longs
    sorted, which brings equal runs together and yields their positions.

    The work is split over successive selects because each step refers to the
    one before inside a lambda, where Spark would otherwise compute it anew for
    every element.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD_PATTERN))
    stop = F.array(*[F.lit(w) for w in STOP_WORDS])
    row = [F.col(f"`{c}`") for c in documents.columns]
    split = documents.select(
        *row, words_of(text).alias("__words"),
        let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup"))).alias("__lines"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit("!")).cast("long").alias("__exclamations"),
    )
    counted = [*row, F.col("n_symbols"), F.col("__exclamations"), F.col("__lines")]
    hashed = split.select(
        *counted, F.size("__words").cast("long").alias("n_words"),
        F.length(F.array_join("__words", "")).cast("long").alias("word_chars"),
        F.size(F.array_intersect(stop, F.col("__words"))).alias("__stop_words"),
        F.transform("__words", lambda w: F.xxhash64(w)).alias("__hashes"),
    )
    counted += [F.col("n_words"), F.col("word_chars"), F.col("__stop_words")]
    runs = hashed.select(*counted, F.transform(
        F.slice("__hashes", 1, F.greatest(F.size("__hashes") - (window - 1), F.lit(0))),
        lambda h, i: F.xxhash64(h, *[F.get("__hashes", i + k) for k in range(1, window)]),
    ).alias("__runs"))
    high_bits = F.call_function("shiftleft", F.lit(-1).cast("long"), F.length(F.bin(F.size("__runs"))))
    masked = runs.select(*counted, F.col("__runs"), high_bits.alias("__high"))
    ordered = masked.select(*counted, F.col("__high"), F.when(
        F.size(F.array_distinct("__runs")) < F.size("__runs"),
        F.sort_array(F.transform("__runs", lambda h, i: h.bitwiseAND(F.col("__high")).bitwiseOR(i.cast("long")))),
    ).alias("__ordered"))
    same_as_next = F.filter(
        F.sequence(F.lit(0), F.size("__ordered") - 2),
        lambda i: F.get("__ordered", i).bitwiseXOR(F.get("__ordered", i + 1)).bitwiseAND(F.col("__high")) == 0)
    repeated = ordered.select(*counted, F.when(F.col("__ordered").isNotNull(), F.array_sort(F.array_distinct(F.flatten(
        F.transform(same_as_next, lambda i: F.transform(
            F.array(F.get("__ordered", i), F.get("__ordered", i + 1)),
            lambda x: x.bitwiseAND(F.bitwise_not("__high")))))))).alias("__at"))
    covered = F.aggregate(
        F.transform("__at", lambda p, i: F.least(F.coalesce(F.get("__at", i + 1) - p, F.lit(window)), F.lit(window))),
        F.lit(0).cast("long"), lambda total, n: total + n)
    # The part of a random number below 1 is always 0. It keeps a later filter above
    # this select; pushed below, it would hold every step many times over.
    held = F.floor(F.rand(0)).cast("long")
    return repeated.select(*counted, (F.coalesce(covered, F.lit(0)) + held).cast("long").alias("n_repeat_words"))


def _verdict(rules: tuple, measures: dict[str, Column]) -> Column:
    conditions = []
    for measure, low, high in rules:
        if low is not None:
            conditions.append(measures[measure] >= low)
        if high is not None:
            conditions.append(measures[measure] <= high)
    return reduce(lambda a, b: a & b, conditions, F.lit(True))


def judge(documents: DataFrame, rules: tuple = RULES, min_words: int = MIN_WORDS,
          max_repeat_percent: int = MAX_REPEAT_PERCENT) -> DataFrame:
    """``documents`` with their measures, ``base_failed`` and ``kept``.

    Null and empty texts have no words and fail. Repeated rows are judged
    alike. Input columns named like a result are replaced.
    """
    own = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    words = F.greatest("n_words", F.lit(1))
    measures = {
        "mean_word_chars": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "exclamations_per_word": F.col("__exclamations") / words,
        "duplicate_line_share": F.col("__lines.dup") / F.greatest("__lines.n", F.lit(1)),
        "stop_words": F.col("__stop_words"),
    }
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return (
        with_measures(documents.drop(*own))
        .withColumns({"n_dup_lines": F.col("__lines.dup").cast("long"), "base_failed": failed,
                      "kept": ~failed & _verdict(rules, measures)})
        .drop("__lines", "__exclamations", "__stop_words")
    )


def judge_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's measures and whether the quality rules keep it."""
    judged = judge(read_table(spark, source_dir, "documents").select("doc_id", "text"))
    return judged.drop("text")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the quality rules, columns unchanged."""
    judged = judge(docs.select(F.struct("*").alias("row"), "text"))
    return judged.where("kept").select("row.*")
