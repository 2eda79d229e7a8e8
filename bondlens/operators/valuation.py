"""Quotes joined to their day's terms and valued.

Terms are valued once per terms row (clause parsing, rating rank, size
unit) and joined to quotes on the terms run chosen for the quote's date
and segment, so clause text is parsed once per scrape, not once per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bondlens.functions.clauses import remaining_coupons
from bondlens.functions.parsing import years_left
from bondlens.params import DEFAULT, Params

TERMS_FIELDS = (
    "rating", "rating_rank", "issue_size", "start_ts", "expire_ts", "is_listed",
    "redeem_price", "coupons",
)

ENRICHED_COLUMNS = (
    "snapshot_date", "segment", "code", "name", "price", "pchange", "double_low", "premium",
    "convert_value", "stock_price", "bond_value", "rating", "rating_rank", "issue_size",
    "years_left", "anchor", "buy_ceiling", "is_overpriced", "anchor_source", "expire_ts",
    "is_listed",
)


def double_low(price, premium):
    """Price plus conversion premium (already in points); NULL if either is missing."""
    return price + premium


def with_scores(valued: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Add what follows from price, premium and anchor alone: score, buy ceiling and overpriced flag."""
    scored = valued.withColumns({
        "double_low": double_low(F.col("price"), F.col("premium")), "buy_ceiling": F.col("anchor") * F.lit(1.0 + p.buffer),
    })
    return scored.withColumn("is_overpriced", F.coalesce(F.col("price") > F.col("buy_ceiling"), F.lit(False)))


def with_valuation(bonds: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Add score, remaining coupons, anchor, buy ceiling, overpriced flag and years left."""
    remaining = remaining_coupons(F.col("coupons"), F.col("start_ts"), F.col("as_of"))
    clause_ready = (
        F.col("redeem_price").isNotNull() & (F.size("coupons") > 0) & F.col("start_ts").isNotNull()
    )
    anchor = F.when(clause_ready, F.col("redeem_price") + remaining).otherwise(F.col("bond_value"))
    source = (
        F.when(clause_ready, F.lit("clause"))
        .when(F.col("bond_value").isNotNull(), F.lit("bond_value"))
        .otherwise(F.lit(None).cast("string"))
    )
    out = bonds.withColumns(
        {
            "years_left": years_left(F.col("expire_ts"), F.col("as_of")),
            "anchor": anchor,
            "anchor_source": source,
        }
    )
    return with_scores(out, p)


def enriched_bonds(quotes_day: DataFrame, terms_valued: DataFrame, resolved: DataFrame,
                   p: Params = DEFAULT, keep: tuple[str, ...] = (), tasks: int = 0) -> DataFrame:
    """Every quote row of every run date left-joined to its day's terms and valued.

    Each quote row pairs with every terms row of the same code in the terms
    run serving its date and segment; unmatched quotes keep NULL terms. With more
    tasks than the session has for shuffles, the rows are dealt to so many.
    """
    terms_run = resolved.where(F.col("feed") == "terms").select(
        "snapshot_date", "segment", F.col("capture_id").alias("terms_capture_id")
    )
    terms = terms_valued.select(
        F.col("capture_id").alias("terms_capture_id"), "code", *TERMS_FIELDS
    )
    quotes = quotes_day.join(terms_run, ["snapshot_date", "segment"], "left")
    if tasks > int(quotes.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        quotes = quotes.repartition(tasks, "terms_capture_id", "code")
    joined = quotes.join(terms, ["terms_capture_id", "code"], "left")
    return with_valuation(joined, p).select(*ENRICHED_COLUMNS, *keep)


def remaining_coupon_rows(terms_day: DataFrame) -> DataFrame:
    """Coupons still to be paid for each bond's terms on each run date."""
    return terms_day.select(
        "snapshot_date",
        "segment",
        "code",
        F.size("coupons").alias("n_coupons"),
        remaining_coupons(F.col("coupons"), F.col("start_ts"), F.col("as_of")).alias("remaining"),
    )


def years_left_rows(terms_day: DataFrame) -> DataFrame:
    """Years from the valuation time to maturity for each bond's terms on each run date."""
    return terms_day.select(
        "snapshot_date", "segment", "code", "expire_ts",
        years_left(F.col("expire_ts"), F.col("as_of")).alias("years_left"),
    )


def anchor_sources(universe: DataFrame) -> DataFrame:
    """Per run date and anchor source, how many tradable bonds are valued that way."""
    return universe.groupBy("snapshot_date", "anchor_source").agg(
        F.count(F.lit(1)).alias("bonds"),
        F.count_if(F.col("is_overpriced")).alias("overpriced"),
        F.avg("anchor").alias("mean_anchor"),
    )


def quotes_without_terms(quotes_day: DataFrame, terms_valued: DataFrame, resolved: DataFrame) -> DataFrame:
    """Quoted bonds with no terms row on their run date and segment.

    The test runs against the terms run serving each date, so the per-day
    terms rows are never built.
    """
    keys = ["snapshot_date", "segment", "code"]
    terms_run = resolved.where(F.col("feed") == "terms").select(
        "snapshot_date", "segment", F.col("capture_id").alias("terms_capture_id")
    )
    have_terms = terms_valued.select(F.col("capture_id").alias("terms_capture_id"), "code")
    missing = quotes_day.join(terms_run, ["snapshot_date", "segment"], "left").join(
        have_terms, ["terms_capture_id", "code"], "left_anti"
    )
    return missing.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("quote_rows"), F.max("price").alias("max_price")
    )
