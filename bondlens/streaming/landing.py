"""Landed slices: what a batch of a stream leaves in a folder, replaced as a whole when the batch is replayed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bondlens.sources.tables import SCHEMAS


def land(batch: DataFrame, path: str, batch_id: int) -> None:
    """Write a batch under its id; doing it again replaces the same slice."""
    (
        batch.withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id").parquet(path)
    )


def read_table_stream(spark: SparkSession, landing: str, name: str, table: str | None = None) -> DataFrame:
    """A raw table under the landing folder as a stream, be it one file or a folder of parts."""
    # A pattern, since a stream takes a plain path for a folder.
    return spark.readStream.schema(SCHEMAS[name]).parquet(f"{landing}/{table or name}*")


def land_stream(stream: DataFrame, path: str, checkpoint: str, reduce=lambda batch: batch) -> None:
    """Land everything that has arrived, reduced batch by batch, then stop; call again to go on with new files."""
    reduce(stream.sparkSession.createDataFrame([], stream.schema)).write.mode("append").parquet(path)  # so there is a table to read
    query = (
        stream.writeStream.foreachBatch(lambda batch, batch_id: land(reduce(batch), path, batch_id))
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
