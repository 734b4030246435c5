"""Exact deduplication as a stateful stream.

The digests of delivered documents run through a Structured Streaming
aggregation whose state never expires: per digest it retains the identifier of
the document that stays, the file that document came from and the number of
copies. The state lives in RocksDB on the executors' disks, with snapshots in
the shared folder, so it may exceed memory and survives a lost executor. Give
the same ``state_dir`` again and later deliveries are matched against
everything seen before. Name each delivery, and a run that is repeated after a
failure counts it once.

A digest seen twice is a hit, and hits are checked on their full texts; those of
earlier deliveries are read back from the files they came from. Texts that differ
under one digest are told apart by the texts themselves.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from faretap.llm.common import read_table, with_row_keys
from faretap.sinks.warehouse import new_run_dir

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# A digest takes some 50 bytes, so this many are broadcast; more are joined by shuffle.
BROADCAST_DIGESTS = 500_000


def sha256(text: Column) -> Column:
    """The SHA-256 digest of ``text`` in UTF-8, as lowercase hex."""
    return F.sha2(text, 256)


def _update_state(spark: SparkSession, digests: str, schema: StructType, state: str) -> DataFrame:
    """Runs the digests that arrived in ``digests`` through the keyed state and
    returns the state's rows (digest, keep_id, keep_file, group_size)."""
    session = spark.newSession()
    for key, value in {
        "spark.sql.shuffle.partitions": spark.conf.get("spark.sql.shuffle.partitions"),
        "spark.sql.session.timeZone": spark.conf.get("spark.sql.session.timeZone"),
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB,
        "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
        "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
        # Else every state partition reserves some 4 MB of disk, however small it is.
        "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    }.items():
        session.conf.set(key, value)
    arrived = session.readStream.schema(schema).parquet(digests)
    query = (
        arrived.groupBy("digest")
        .agg(F.max(F.struct("doc_id", "file")).alias("keep"), F.count(F.lit(1)).alias("copies"))
        .writeStream.outputMode("update").format("noop")
        .option("checkpointLocation", state).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    value = spark.read.format("statestore").load(state)
    keep, copies = [F.col("value")[f.name] for f in value.schema["value"].dataType.fields]
    return value.select(F.col("key.digest").alias("digest"), keep["doc_id"].alias("keep_id"),
                        keep["file"].alias("keep_file"), copies.alias("group_size"))


def _deliver(rows: DataFrame, aside: str, path: str) -> None:
    """Write ``rows`` to ``aside`` and move them to ``path`` when all are there.
    What an earlier run has delivered there stays."""
    spark = rows.sparkSession
    source, target = (spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p) for p in (aside, path))
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(target):
        return
    rows.write.parquet(aside)
    files.mkdirs(target.getParent())
    if not files.rename(source, target):
        raise OSError(f"cannot move {aside} to {path}")


def _earlier_texts(spark: SparkSession, earlier: DataFrame, hits: DataFrame, digest) -> DataFrame | None:
    """(doc_id, digest, text) of the rows of ``earlier`` (doc_id, digest, file) whose
    digest is among ``hits``, read back from their files; None without such rows."""
    found = earlier.join(hits, "digest", "left_semi")
    files = [unquote(r[0]) for r in found.select("file").distinct().collect()]
    if not files:
        return None
    text = F.coalesce(F.col("text"), F.lit(""))
    texts = spark.read.parquet(*files).select("doc_id", digest(text).alias("digest"), text.alias("text"))
    texts = texts.join(hits, "digest", "left_semi")
    lost = found.select("digest").distinct().join(texts, "digest", "left_anti")
    if not lost.isEmpty():
        raise ValueError("texts of an earlier delivery are no longer in the files they came from")
    return texts


def group_copies(documents: DataFrame, digest=sha256, state_dir: str | None = None,
                 delivery: str | None = None) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text): the group of equal texts.

    Returns doc_id, digest, keep_id (the largest doc_id of the group),
    group_size and kept. A null text equals the empty one. Rows that repeat a
    doc_id with the same text stay or go together. An empty table gives an
    empty result.

    With a ``state_dir``, groups reach over all deliveries to it. The Parquet files
    that ``documents`` come from must then stay as they are and hold doc_id and
    text; documents that come from no file are stored there. A second run under
    the same ``delivery`` name takes what the first one delivered.
    """
    spark = documents.sparkSession
    lasting = state_dir is not None
    state_dir = state_dir or new_run_dir(spark, "seen-documents")
    run = new_run_dir(spark, "delivery").rsplit("/", 1)[1]
    if lasting and not documents.inputFiles():
        documents.select("doc_id", "text").write.parquet(f"{state_dir}/texts/{run}")
        documents = spark.read.parquet(f"{state_dir}/texts/{run}")
    text = F.coalesce(F.col("text"), F.lit(""))
    digests, delivery = f"{state_dir}/digests", delivery or run
    rows = documents.select("doc_id", digest(text).alias("digest"), F.input_file_name().alias("file"))
    _deliver(rows, f"{state_dir}/arriving/{run}", f"{digests}/delivery={delivery}")
    logged = StructType([*rows.schema.fields, StructField("delivery", StringType())])
    state = _update_state(spark, f"{digests}/delivery=*", rows.schema, f"{state_dir}/state")
    rows = spark.read.schema(rows.schema).parquet(f"{digests}/delivery={delivery}").drop("file")
    hits = state.where("group_size > 1").select("digest")
    if hits.count() <= BROADCAST_DIGESTS:
        hits = F.broadcast(hits)
    texts = documents.select("doc_id", digest(text).alias("digest"), text.alias("text")).join(hits, "digest", "left_semi")
    if lasting:
        log = spark.read.schema(logged).parquet(digests).where(F.col("delivery") != delivery)
        earlier = _earlier_texts(spark, log, hits.join(rows, "digest", "left_semi"), digest)
        texts = texts if earlier is None else texts.unionByName(earlier)
    # Copies collapse in each task before they move, so a large group is small here.
    texts = texts.groupBy("digest", "text").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    clashes = texts.groupBy("digest").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("digest")
    grouped = rows.join(state, "digest")
    if not clashes.isEmpty():
        apart = (
            documents.select("doc_id", digest(text).alias("digest"), text.alias("text"))
            .join(clashes, "digest", "left_semi").join(texts, ["digest", "text"]).drop("text")
            .withColumn("keep_file", F.lit(None).cast("string"))
        )
        grouped = grouped.join(clashes, "digest", "left_anti").unionByName(apart)
    return grouped.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))


def find_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's group of exact copies and whether the document stays."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return group_copies(documents).select("doc_id", "keep_id", "group_size", "kept",
                                          F.col("digest").alias("text_sha256"), "keep_file")


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, columns unchanged.

    The row with the largest doc_id stays. Rows are told apart by a key of their
    own, since doc_ids may be missing, repeated or shared by different texts.
    """
    rows = with_row_keys(docs)
    gone = group_copies(rows.select(F.struct("doc_id", "__row").alias("doc_id"), "text")).where("not kept")
    gone = gone.select(F.col("doc_id")["__row"].alias("__row"))
    if gone.count() <= BROADCAST_DIGESTS:
        gone = F.broadcast(gone)
    return rows.join(gone, "__row", "left_anti").select(*docs.columns)
