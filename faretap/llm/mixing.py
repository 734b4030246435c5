"""Mixing sources to target weights.

Each source gets a share of a word budget in proportion to its weight. A
source can be repeated at most ``max_epochs`` times; what it cannot use is
shared out again among the others by weight, until no source is above its
limit (capped water-filling). The shares are then drawn as whole repetitions
of every document plus a seeded sample for the fractional repetition.

The sample is drawn by bucket: documents fall into ``SAMPLE_BUCKETS`` seeded
hash buckets per source, and buckets are taken in order while they fit. So a
source is planned from a bounded list of bucket sizes whatever its row count,
the decision for a document needs only its own source and bucket, and reruns
agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faretap.llm.common import materialise, read_table, word_count

SAMPLE_BUCKETS = 1024
# The plan of one source is at most some 10 kB, so this many are broadcast.
BROADCAST_SOURCES = 2_000

MAX_EPOCHS = 2.0
BUDGET_SHARE = 1.5
WEIGHT_CYCLE = (5.0, 2.0, 1.0)


def cycled_weights(sources: DataFrame, cycle: tuple[float, ...] = WEIGHT_CYCLE) -> DataFrame:
    """``sources`` with a ``weight`` dealt from ``cycle`` in code-point order of
    the source name, null last."""
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    return sources.withColumn("weight", F.get(weights, (position - 1) % len(cycle)))


def capped_targets(sources: DataFrame, budget_share: float = BUDGET_SHARE, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """``sources`` (source, source_size, weight) with each one's ``target``.

    Sources reach their limit in the order of limit over weight. Were all
    before a source full, the rest of the budget over the rest of the weight
    would be its level; the highest such level is where resharing settles, and
    a target is the lower of limit and level times weight. The windows run
    over one row per source, never over documents.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    in_order = Window.orderBy(F.col("__limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    onward = in_order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    budget = F.sum("source_size").over(everything) * F.lit(float(budget_share))
    level = (budget - F.coalesce(F.sum("__limit").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    return (
        sources.withColumn("__limit", limit)
        .withColumn("__level", level)
        .withColumn("__level", F.max("__level").over(everything))
        .withColumn("target", F.least("__limit", F.col("__level") * F.col("weight")))
        .drop("__limit", "__level")
    )


def _sampled_buckets(buckets: Column, room: Column) -> Column:
    """The buckets (structs of bucket and words) that fill ``room`` words.

    In bucket order each is taken if it still fits; at the end one more is
    taken when that brings the total nearer to ``room``.
    """
    start = F.struct(F.lit(0).cast("long").alias("words"), F.array().cast("array<int>").alias("taken"))
    filled = F.aggregate(
        buckets,
        start,
        lambda acc, b: F.when(
            (b["words"] > 0) & (acc["words"] + b["words"] <= room),
            F.struct((acc["words"] + b["words"]).alias("words"),
                     F.concat(acc["taken"], F.array(b["bucket"])).alias("taken")),
        ).otherwise(acc),
        lambda acc: F.concat(
            acc["taken"],
            F.coalesce(
                F.slice(
                    F.transform(
                        F.array_sort(
                            F.transform(
                                F.filter(buckets, lambda b: ~F.array_contains(acc["taken"], b["bucket"])
                                         & (b["words"] < 2 * (room - acc["words"]))),
                                lambda b: F.struct(F.abs(room - acc["words"] - b["words"]).alias("off"),
                                                   b["bucket"].alias("bucket")),
                            )
                        ),
                        lambda x: x["bucket"],
                    ),
                    1, 1,
                ),
                F.array().cast("array<int>"),
            ),
        ),
    )
    return filled


def mix(documents: DataFrame, size: Column, seed: int = 0, budget_share: float = BUDGET_SHARE,
        max_epochs: float = MAX_EPOCHS, cycle: tuple[float, ...] = WEIGHT_CYCLE) -> DataFrame:
    """``documents`` (doc_id, source, ...) with how often the mix takes each.

    Adds ``size``, ``source_size``, ``target`` and ``repeats``. Null sources
    form one source. A document without words is never sampled; an empty table
    gives an empty result. Rows with the same doc_id and source are taken
    equally often. Columns of these names in the input are replaced.
    """
    own = ["size", "source_size", "target", "repeats"]
    sized = documents.drop(*own).withColumn("size", size).withColumn(
        "__bucket", F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id")), F.lit(SAMPLE_BUCKETS)).cast("int")
    )
    sources = (
        sized.groupBy("source", "__bucket").agg(F.sum("size").alias("words"))
        .groupBy("source").agg(
            F.sum("words").alias("source_size"),
            F.array_sort(F.collect_list(F.struct(F.col("__bucket").alias("bucket"), "words"))).alias("buckets"),
        )
    )
    sources = materialise(sources, "mix-sources")
    # The windows over all sources see a name and a size of each, not its buckets.
    targets = capped_targets(cycled_weights(sources.select("source", "source_size"), cycle), budget_share, max_epochs)
    targets = targets.select(F.col("source").alias("__source"), "target")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    plan = (
        sources.join(targets, F.col("source").eqNullSafe(F.col("__source")))
        .withColumn("whole", epochs.cast("long"))
        .withColumn("room", F.col("target") - F.col("whole") * F.col("source_size"))
        .select("__source", "source_size", "target", F.col("whole").alias("__whole"),
                _sampled_buckets(F.col("buckets"), F.col("room")).alias("__taken"))
    )
    plan = materialise(plan, "mix-plan")
    if plan.count() <= BROADCAST_SOURCES:
        plan = F.broadcast(plan)
    sampled = F.array_contains("__taken", F.col("__bucket")) & (F.col("size") > 0)
    return (
        sized.join(plan, F.col("source").eqNullSafe(F.col("__source")))
        .withColumn("repeats", F.col("__whole") + sampled.cast("long"))
        .drop("__bucket", "__source", "__whole", "__taken")
    )


def mix_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words the training mix takes from each document."""
    documents = read_table(spark, source_dir, "documents")
    sizes = materialise(documents.select("doc_id", "source", word_count(F.col("text")).alias("words")), "mix-sizes")
    mixed = mix(sizes, F.col("words"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"),
                        "repeats", "source")


def repeat_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` as the mix takes them: a document taken twice is two rows. Columns
    stay as they are, whatever their names."""
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "source", word_count(F.col("text")).alias("words"))
    mixed = mix(rows, F.col("words"))
    copies = F.explode(F.array_repeat(F.lit(0), F.col("repeats").cast("int")))
    return mixed.select("row", copies).select("row.*")
