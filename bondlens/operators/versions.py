"""One history of each bond's terms from the repeated full scrapes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ATTRIBUTES = ("rating_rank", "issue_size", "is_listed", "expire_ts")


def terms_versions(terms: DataFrame, capture_log: DataFrame) -> DataFrame:
    """Each bond's terms with the period in which they held, from complete terms scrapes.

    Repeated rows of a scrape give their smallest value, a missing value is the
    last one known, and scrapes without the bond are passed over. A version is
    the longest stretch of scrapes with all four attributes unchanged. After
    the first reduction there is one row per bond and scrape.
    """
    runs = capture_log.where((F.col("feed") == "terms") & (F.col("status") == "complete"))
    rows = terms.where(F.col("code").isNotNull()).drop("segment").join(
        runs.select("capture_id", "segment", "started_at"), "capture_id"
    )
    seen = rows.groupBy("segment", "code", "started_at", "capture_id").agg(*[F.min(c).alias(c) for c in ATTRIBUTES])
    bond = Window.partitionBy("segment", "code")
    in_order = bond.orderBy("started_at", "capture_id")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    known = seen.select(
        "segment", "code", "started_at", "capture_id",
        F.struct(*[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in ATTRIBUTES]).alias("terms"),
    )
    changed = ~F.col("terms").eqNullSafe(F.lag("terms").over(in_order))
    numbered = known.withColumn("changed", changed).withColumn("version", F.sum(F.col("changed").cast("int")).over(so_far))
    versions = numbered.groupBy("segment", "code", "version").agg(
        F.min("started_at").alias("valid_from"), F.first("terms").alias("terms"), F.count("*").alias("runs")
    )
    return versions.select(
        "segment", "code", F.col("version").cast("int").alias("version"), "valid_from",
        F.lead("valid_from").over(bond.orderBy("version")).alias("valid_to"),
        *[F.col(f"terms.{c}") for c in ATTRIBUTES], "runs",
    )
