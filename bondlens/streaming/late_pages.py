"""Fetched quote pages of which nothing reached storage in time, from both feeds read as streams.

Each stream lands what the match needs, and the match is made on what has
landed. So it depends neither on the order in which rows arrive nor on where a
run stopped, which a join that forgets old rows could not promise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bondlens.sources.tables import SCHEMAS
from bondlens.streaming.landing import land_stream, read_table_stream

PAGE = ("capture_id", "page_no")


def run_page_match(spark: SparkSession, landing: str, out: str, page_table: str = "page_log", quote_table: str = "quote_capture") -> None:
    """Take in all new rows of both feeds; progress and landed rows live under ``out``."""
    land_stream(read_table_stream(spark, landing, "page_log", page_table), f"{out}/pages", f"{out}/progress/pages")
    landings = lambda batch: batch.select(*PAGE, "landed_at").distinct()
    land_stream(read_table_stream(spark, landing, "quote_capture", quote_table), f"{out}/landings", f"{out}/progress/landings", landings)


def late_pages(spark: SparkSession, out: str, hours: int = 1) -> DataFrame:
    """Logged pages without a row that landed from their fetch to ``hours`` later; repeated log rows stay.

    A page is judged once both feeds hold a time that lies more than ``hours``
    after its fetch, so a page is never called late because a feed lags behind.
    """
    pages = spark.read.schema(SCHEMAS["page_log"]).parquet(f"{out}/pages")
    landings = spark.read.schema("capture_id bigint, page_no int, landed_at timestamp_ntz").parquet(f"{out}/landings")
    wait = F.make_dt_interval(hours=F.lit(hours))
    seen = F.least(pages.select(F.max("fetched_at")).scalar(), landings.select(F.max("landed_at")).scalar())
    judged = pages.where((F.col("fetched_at") + wait < seen) & landings.select(F.count("landed_at") > 0).scalar()).alias("p")
    on_time = F.col("l.landed_at").between(F.col("p.fetched_at"), F.col("p.fetched_at") + wait)
    same = [F.col(f"p.{c}") == F.col(f"l.{c}") for c in PAGE]
    return judged.join(landings.alias("l"), same[0] & same[1] & on_time, "left_anti").drop("batch_id")
