"""Exact duplicates in a growing folder of documents, by a stream that remembers every text it has seen.

Texts count as equal when they are the same without their white space. The
stream keeps one entry for each different text, with no expiry: its digest, how
many rows have it, and of the row that stays its id and its place in the files.
The entries live on disk (RocksDB) in the folder of the stream's progress, so a
restart goes on where the last run stopped, and only new files are read.

A digest alone doesn't prove that texts are equal. Rows that hit an entry of
another row are therefore compared by their full bytes before they are marked.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bondlens.sources.workspace import stored

WHITE_SPACE = " \t\n\x0b\x0c\r"
HOT = 100_000  # rows of one text from which it is looked up without moving its rows
STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",  # a run reads what is new and ends, so no task leaves a store open
}
PARTITIONS = "spark.sql.shuffle.partitions"


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _rows(docs: DataFrame, text: str, doc_id: str, digest: Callable[[Column], Column]) -> DataFrame:
    """Each document's id, bare text and digest, and its order among equal texts, which ends with its place."""
    bare = F.coalesce(F.col(text), F.lit(""))
    for blank in WHITE_SPACE:
        bare = F.replace(bare, F.lit(blank), F.lit(""))
    order = F.struct(
        (-F.coalesce(F.length(text), F.lit(0))).alias("shorter"), F.col(doc_id).isNull().alias("unnamed"), F.col(doc_id).alias("doc_id"),
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"),
    )
    return docs.select(F.col(doc_id).alias("doc_id"), bare.alias("bare"), order.alias("order")).withColumn("digest", digest(F.col("bare")))


def remember(
    spark: SparkSession, folder: str, memory: str, text: str = "text", doc_id: str = "doc_id", digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Read the Parquet files that are new in ``folder``, or the one file of that name, and return all entries.

    They have the columns ``digest``, ``first`` (the order of the row that
    stays) and ``n``, the rows with that digest.

    memory: folder for the entries and the progress, used by this stream alone
    and shared by all executors. The first run deals the entries to as many
    partitions as the session has for shuffles, and later runs keep to that.
    """
    session = spark.newSession()
    for name, value in {**STATE, PARTITIONS: spark.conf.get(PARTITIONS)}.items():
        session.conf.set(name, value)
    above, name = folder.rstrip("/").rsplit("/", 1)
    incoming = session.readStream.schema(spark.read.parquet(folder).schema).parquet(f"{above}/{{{name}}}")  # as a pattern it may be one file
    entries = _rows(incoming, text, doc_id, digest).groupBy("digest").agg(F.min("order"), F.count("*"))
    stream = entries.writeStream.format("noop").outputMode("update").option("checkpointLocation", memory)
    stream.trigger(availableNow=True).start().awaitTermination()
    state = session.read.format("statestore").load(memory)
    first, n = state.schema["value"].dataType.names
    return state.select("key.digest", F.col(f"value.{first}").alias("first"), F.col(f"value.{n}").alias("n"))


def _with_entries(rows: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``first`` and ``n`` of the entry with the same digest.

    Entries of over HOT rows are few, at most one for each HOT documents, and
    go to all tasks; their rows then take part in the join under keys of their own.
    The others are merged at every size, so what a run moves grows with its input.
    """
    often = entries.where(F.col("n") > HOT).select("digest", F.struct("first", "n").alias("often"))
    others = entries.where(F.col("n") <= HOT).select(F.col("digest").alias("key"), F.struct("first", "n").alias("entry"))
    key = F.when(F.col("often").isNull(), F.col("digest")).otherwise(F.concat("digest", F.lit("/"), F.col("order.row").cast("string")))
    joined = rows.join(F.broadcast(often), "digest", "left").withColumn("key", key).join(others.hint("merge"), "key", "left")
    return joined.withColumn("entry", F.coalesce("often", "entry")).select(*rows.columns, "entry.first", "entry.n")


def exact_duplicates(
    spark: SparkSession, folder: str, memory: str, text: str = "text", doc_id: str = "doc_id", digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Per document: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (of the text without white space).

    Of equal texts the longest original stays, then the one with the smallest
    id; one without id only if no other is as long. A null text counts as
    empty. Of repeated rows one stays. An empty table gives an empty result.
    Other columns are not carried along.

    folder: Parquet files; those added after the last call are read into
    ``memory``, then every document is marked.
    """
    entries = stored(remember(spark, folder, memory, text, doc_id, digest).where("n > 1"), "texts")
    rows = _rows(spark.read.parquet(folder), text, doc_id, digest)

    hits = _with_entries(rows, entries).where("n > 1")
    different = hits.select("digest", "bare").distinct().groupBy("digest").count().where("count > 1").select("digest")
    different = stored(different, "texts")
    marked = _with_entries(rows.withColumn("text_sha256", sha256(F.col("bare"))).drop("bare"), entries)
    if not different.isEmpty():  # one digest for several texts: these are grouped by the texts themselves
        unlike = rows.join(different, "digest").select("bare", "order")
        apart = unlike.groupBy("bare").agg(F.min("order").alias("own_first"), F.count("*").alias("own_n"))
        apart = unlike.join(apart, "bare").select("order", "own_first", "own_n")
        marked = marked.join(apart, "order", "left")
        marked = marked.withColumns({"first": F.coalesce("own_first", "first"), "n": F.coalesce("own_n", "n")})
    first = F.coalesce("first", "order")
    return marked.select(
        F.col("doc_id").alias(doc_id), first["doc_id"].alias("keep_id"), F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        ((first["file"] == F.col("order.file")) & (first["row"] == F.col("order.row"))).alias("kept"), "text_sha256",
    )
