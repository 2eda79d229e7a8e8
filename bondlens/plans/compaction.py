"""A smaller copy of the quote captures that still gives every run date's board."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bondlens.plans.daily import DailyScreen
from bondlens.plans.sizing import broadcast_if_small


def _contents(quotes: DataFrame) -> DataFrame:
    """Per run its number of rows and a sum of their hashes, which tells runs with other rows apart."""
    row = F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in quotes.columns]).cast("decimal(38,0)")
    return quotes.groupBy("capture_id").agg(F.count(F.lit(1)).alias("rows"), F.sum(row).alias("hashes"))


def compact_captures(daily: DailyScreen, path: str) -> DataFrame:
    """Write the quote runs that serve a run date to ``path`` and return what was kept by segment and month.

    A board is made from the whole rows of one run, so boards stay the same if
    every kept run does; that is checked before anything is returned. The
    original isn't touched.
    """
    quotes = daily.captures.quote_capture
    kept = daily.resolved.where(F.col("feed") == "quotes").select("capture_id").distinct()
    kept = broadcast_if_small(kept)
    quotes.join(kept, "capture_id", "left_semi").select(quotes.columns).write.parquet(path)
    copy = daily.spark.read.schema(quotes.schema).parquet(path)
    before, after = _contents(quotes.join(kept, "capture_id", "left_semi").select(quotes.columns)), _contents(copy)
    if not before.exceptAll(after).isEmpty() or not after.exceptAll(before).isEmpty():
        raise RuntimeError(f"the copy in {path} differs from the captures it was made from")

    month = F.trunc("captured_at", "month").alias("month")
    sizes = quotes.groupBy("capture_id", month).agg(F.count(F.lit(1)).alias("rows"))
    runs = sizes.join(kept.withColumn("kept", F.lit(1)), "capture_id", "left").join(
        daily.captures.capture_log.select("capture_id", "segment"), "capture_id", "left"
    )
    return runs.groupBy("segment", "month").agg(
        F.count_distinct("capture_id").alias("runs"), F.count_distinct(F.when(F.col("kept") == 1, F.col("capture_id"))).alias("kept_runs"),
        F.sum("rows").alias("rows"), F.coalesce(F.sum(F.when(F.col("kept") == 1, F.col("rows"))), F.lit(0)).alias("kept_rows"),
    )
