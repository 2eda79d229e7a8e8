"""Screen each run date as soon as the quote runs serving it have completed.

The scrape log and the quote rows are read as file streams from a landing
folder; terms, the run calendar and the legacy history are read whole.
Each micro-batch lands its rows under its batch id (a replay rewrites the
same slice), then refreshes the screen:

1. resolve the serving runs of every run date over the landed log;
2. fingerprint each date by its serving runs and their landed row counts;
3. re-screen only dates that pass the input check and whose fingerprint
   changed: their reports, CSV and archive slices are replaced, and their
   history row gets a new version.

A date's history row therefore tracks the rows of its run that have landed
so far; once all input has arrived it equals the batch backfill. Replaying
a batch leaves every fingerprint unchanged, so it adds no history row.
Screening state (fingerprints) and landed rows live under the output
folder, and stream progress in the checkpoint, so a stop at any point
resumes where it left off.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bondlens.operators import history
from bondlens.params import DEFAULT, Params
from bondlens.plans.backfill import Layout, ensure_history, screen_dates
from bondlens.plans.daily import DailyScreen
from bondlens.sources import store
from bondlens.sources.history_store import add_version, read_history
from bondlens.sources.tables import SCHEMAS, Captures
from bondlens.streaming.landing import land, read_table_stream


@dataclass
class LandedCaptures(Captures):
    """Captures whose log and quote rows come from what the stream has landed."""

    landed: str = ""

    @cached_property
    def quote_capture(self) -> DataFrame:
        return self.spark.read.schema(SCHEMAS["quote_capture"]).parquet(f"{self.landed}/quote_capture")

    @cached_property
    def quote_run_sizes(self) -> DataFrame:
        """Landed rows of each quote run, from the counts that each batch left."""
        counts = self.spark.read.schema("capture_id bigint, rows bigint").parquet(f"{self.landed}/quote_counts")
        return counts.groupBy("capture_id").agg(F.sum("rows").alias("rows"))

    @cached_property
    def capture_log(self) -> DataFrame:
        return self.spark.read.schema(SCHEMAS["capture_log"]).parquet(f"{self.landed}/capture_log")


def _land_quotes(batch: DataFrame, landed: str, batch_id: int) -> None:
    """Land a batch of quote rows, then their number per run; only the batch's own rows are counted."""
    land(batch, f"{landed}/quote_capture", batch_id)
    own = batch.sparkSession.read.schema("capture_id bigint, batch_id bigint").parquet(f"{landed}/quote_capture")
    counts = own.where(F.col("batch_id") == batch_id).groupBy("capture_id").agg(F.count(F.lit(1)).alias("rows"))
    land(counts, f"{landed}/quote_counts", batch_id)


def fingerprints(captures: Captures, resolved: DataFrame) -> DataFrame:
    """Per run date, the serving runs of both feeds with their landed row counts, as one value."""
    runs = resolved.join(captures.quote_run_sizes, "capture_id", "left").select(
        "snapshot_date",
        F.struct("feed", "segment", "capture_id", F.coalesce("rows", F.lit(0)).alias("rows")).alias("run"),
    )
    return runs.groupBy("snapshot_date").agg(F.array_sort(F.collect_list("run")).alias("fingerprint"))


def refresh(spark: SparkSession, captures: Captures, out: Layout, p: Params = DEFAULT) -> int:
    """Re-screen the run dates whose serving data changed; returns how many were screened."""
    daily = DailyScreen(captures, p)
    state_path = f"{out.root}/_state/fingerprints"
    fp = fingerprints(captures, daily.resolved)
    ok = daily.input_check.where(F.col("ok")).select("snapshot_date")
    ready = fp.join(ok, "snapshot_date", "left_semi")
    try:
        seen = store.read_dated(spark, state_path)
        changed = ready.join(seen, ["snapshot_date", "fingerprint"], "left_anti")
    except Exception as e:
        if "PATH_NOT_FOUND" not in str(e):
            raise
        changed = ready
    changed = changed.checkpoint(eager=True)
    if changed.isEmpty():
        return 0
    dates = changed.select("snapshot_date")
    summary = screen_dates(daily, dates, out)
    recorded_legacy = history.import_legacy(captures.legacy_history).select("snapshot_date")
    new_rows = summary.join(recorded_legacy, "snapshot_date", "left_anti").select(*history.HISTORY_COLUMNS)
    add_version(new_rows.withColumn("origin", F.lit("screen")), out.history)
    store.write_dated(changed, state_path, dates)
    return changed.count()


def run_incremental(spark: SparkSession, landing: str, static_root: str, out_root: str, checkpoint: str,
                    p: Params = DEFAULT, quote_table: str = "quote_capture", log_table: str = "capture_log") -> None:
    """Process everything landed so far, then stop; call again to resume with new files.

    Each table is a file or a folder of part files under the landing folder.
    """
    out = Layout(out_root)
    landed = f"{out_root}/_landed"
    captures = LandedCaptures(spark, static_root, landed=landed)
    ensure_history(spark, captures, out.history)

    log = read_table_stream(spark, landing, "capture_log", log_table).withColumn("kind", F.lit("log"))
    quotes = read_table_stream(spark, landing, "quote_capture", quote_table).withColumn("kind", F.lit("quote"))
    both = log.unionByName(quotes, allowMissingColumns=True)
    log_cols = [f.name for f in log.schema.fields if f.name != "kind"]
    quote_cols = [f.name for f in quotes.schema.fields if f.name != "kind"]

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        land(batch.where(F.col("kind") == "log").select(*log_cols), f"{landed}/capture_log", batch_id)
        _land_quotes(batch.where(F.col("kind") == "quote").select(*quote_cols), landed, batch_id)
        refresh(spark, LandedCaptures(spark, static_root, landed=landed), out, p)

    q = (
        both.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def incremental_history(spark: SparkSession, out_root: str) -> DataFrame:
    return read_history(spark, Layout(out_root).history)
