"""Alerts for bonds that become callable, kept up as quotes arrive.

The quote stream is reduced to one row per scrape run and bond, which tells
whether the call trigger was met, and the run log is landed as it is. Each call
takes in what is new and works out the alerts anew from these small tables. Late
quotes therefore count for the day of their run, and an alert exists once
however often a batch is replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bondlens.operators import snapshots, strategy
from bondlens.operators.normalize import typed_quotes
from bondlens.sources.tables import SCHEMAS
from bondlens.streaming.landing import land_stream, read_table_stream


def run_call_watch(spark: SparkSession, landing: str, out: str, quote_table: str = "quote_capture", log_table: str = "capture_log") -> None:
    """Take in all new quotes and log rows; progress and landed rows live under ``out``."""
    land_stream(read_table_stream(spark, landing, "capture_log", log_table), f"{out}/log", f"{out}/progress/log")
    quotes = read_table_stream(spark, landing, "quote_capture", quote_table)
    land_stream(quotes, f"{out}/met", f"{out}/progress/quotes", lambda batch: strategy.trigger_met(typed_quotes(batch)))


def call_alerts(spark: SparkSession, out: str, run_dates: DataFrame) -> DataFrame:
    """The alerts that follow from everything taken in so far."""
    log = spark.read.schema(SCHEMAS["capture_log"]).parquet(f"{out}/log")
    met = spark.read.schema("capture_id bigint, code string, met int").parquet(f"{out}/met")
    resolved = snapshots.resolve_snapshots(log, run_dates)
    return strategy.call_alerts(strategy.call_trigger_progress(met, met.select("capture_id").distinct(), resolved))
