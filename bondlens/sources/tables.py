"""Raw capture tables read with explicit schemas.

Feed values stay text here; typing happens in the normalizing operators so
a bad cell never fails a scan. Each table lives at ``<root>/<name>.parquet``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

QUOTE_FIELDS = ("f12", "f14", "f2", "f3", "f227", "f235", "f236", "f237", "f240")
TERMS_FIELDS = (
    "SECURITY_CODE", "SECURITY_NAME_ABBR", "RATING", "ACTUAL_ISSUE_SCALE", "BOND_EXPIRE",
    "BOND_START_DATE", "EXPIRE_DATE", "DELIST_DATE", "INTEREST_RATE_EXPLAIN", "REDEEM_CLAUSE",
)

SCHEMAS = {
    "quote_capture": "capture_id bigint, page_no int, captured_at timestamp_ntz, landed_at timestamp_ntz, "
    + ", ".join(f"{c} string" for c in QUOTE_FIELDS),
    "terms_capture": "capture_id bigint, captured_at timestamp_ntz, "
    + ", ".join(f"{c} string" for c in TERMS_FIELDS),
    "capture_log": "capture_id bigint, segment string, feed string, source string, "
    "started_at timestamp_ntz, finished_at timestamp_ntz, pages_expected int, pages_landed int, "
    "status string",
    "legacy_history": "date string, price_median double, price_mean double, premium_median double, "
    "dl_median double, dl130_count bigint, dl140_count bigint, redeem_watch bigint, verdict string, "
    "empty_signal string",
    "run_dates": "run_date date, run_at timestamp_ntz",
    "page_log": "capture_id bigint, page_no int, fetched_at timestamp_ntz, rows_sent int",
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one raw table of the capture folder with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_legacy_history(spark: SparkSession, root: str) -> DataFrame:
    """The old history file with each row's position in file order (file, then row)."""
    df = read_table(spark, root, "legacy_history")
    return df.withColumn(
        "file_order", F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    )


@dataclass
class Captures:
    """Lazy handles on the raw tables of one capture folder."""

    spark: SparkSession
    root: str

    @cached_property
    def quote_capture(self) -> DataFrame:
        return read_table(self.spark, self.root, "quote_capture")

    @cached_property
    def quote_run_sizes(self) -> DataFrame:
        """Landed rows of each quote scrape run."""
        return self.quote_capture.groupBy("capture_id").agg(F.count(F.lit(1)).alias("rows"))

    @cached_property
    def terms_capture(self) -> DataFrame:
        return read_table(self.spark, self.root, "terms_capture")

    @cached_property
    def capture_log(self) -> DataFrame:
        return read_table(self.spark, self.root, "capture_log")

    @cached_property
    def run_dates(self) -> DataFrame:
        return read_table(self.spark, self.root, "run_dates")

    @cached_property
    def page_log(self) -> DataFrame:
        return read_table(self.spark, self.root, "page_log")

    @cached_property
    def legacy_history(self) -> DataFrame:
        return read_legacy_history(self.spark, self.root)
