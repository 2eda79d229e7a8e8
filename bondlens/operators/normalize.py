"""Typed quote and terms rows from the raw captures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bondlens.functions.clauses import coupon_schedule, redemption_price
from bondlens.functions.parsing import pad_code, to_double, to_ts
from bondlens.functions.rating import rating_rank
from bondlens.params import DEFAULT, Params
from bondlens.plans.sizing import broadcast_if_small

# Feed field of each typed quote column.
QUOTE_NUMBERS = {
    "price": "f2",
    "pchange": "f3",
    "bond_value": "f227",
    "stock_price": "f235",
    "convert_value": "f236",
    "premium": "f237",
    "redeem_trig": "f240",
}


def _segments(capture_log: DataFrame) -> DataFrame:
    return capture_log.select("capture_id", "segment")


def typed_quotes(quote_capture: DataFrame) -> DataFrame:
    """One typed row per landed quote row; repeats stay."""
    return quote_capture.select(
        "capture_id",
        "page_no",
        "captured_at",
        pad_code("f12").alias("code"),
        F.col("f14").alias("name"),
        *[to_double(src).alias(dst) for dst, src in QUOTE_NUMBERS.items()],
    )


def quote_rows(quote_capture: DataFrame, capture_log: DataFrame) -> DataFrame:
    """Typed quote rows with the segment of their run (NULL for an unlogged run).

    The capture log has one row per run, so the lookup never multiplies rows.
    It is broadcast when its size allows, so the raw rows are not shuffled.
    """
    typed = typed_quotes(quote_capture)
    first = ["capture_id", "page_no", "captured_at", "segment"]
    q = typed.join(broadcast_if_small(_segments(capture_log)), "capture_id", "left")
    return q.select(*first, *[c for c in typed.columns if c not in first])


def issue_size_unit(terms_capture: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Per terms run, the median raw size and the divisor to units of 100 million yuan.

    The median is exact and covers every row of the run, delisted bonds and
    repeats included. It is a partial (map-side) aggregate per run, so the
    shuffle carries one value map per run and task, not the rows.
    """
    sized = terms_capture.select("capture_id", to_double("ACTUAL_ISSUE_SCALE").alias("size"))
    agg = sized.groupBy("capture_id").agg(
        F.median("size").alias("raw_median"), F.count("size").alias("sized_rows")
    )
    m = F.col("raw_median")
    divisor = (
        F.when(m > p.size_unit_high, F.lit(100000000.0))
        .when(m < p.size_unit_low, F.lit(10000.0))
        .otherwise(F.lit(1.0))
    )
    return agg.select("capture_id", "raw_median", divisor.alias("divisor"), "sized_rows")


def terms_rows(terms_capture: DataFrame, capture_log: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """One typed row per terms row; repeats stay; sizes in units of 100 million yuan."""
    unit = issue_size_unit(terms_capture, p).select("capture_id", "divisor")
    t = terms_capture.join(_segments(capture_log), "capture_id", "left").join(unit, "capture_id", "left")
    return t.select(
        "capture_id",
        "captured_at",
        "segment",
        pad_code("SECURITY_CODE").alias("code"),
        F.col("SECURITY_NAME_ABBR").alias("short_name"),
        F.col("RATING").alias("rating"),
        F.col("BOND_EXPIRE").alias("term"),
        (to_double("ACTUAL_ISSUE_SCALE") / F.col("divisor")).alias("issue_size"),
        to_ts("BOND_START_DATE").alias("start_ts"),
        to_ts("EXPIRE_DATE").alias("expire_ts"),
        F.col("DELIST_DATE").isNull().alias("is_listed"),
        F.col("INTEREST_RATE_EXPLAIN").alias("coupon_text"),
        F.col("REDEEM_CLAUSE").alias("redeem_text"),
    )


def with_clause_fields(terms: DataFrame) -> DataFrame:
    """Add redemption price, coupon schedule and rating rank, each from the row's own text."""
    return terms.withColumns(
        {
            "redeem_price": redemption_price(F.col("coupon_text"), F.col("redeem_text")),
            "coupons": coupon_schedule(F.col("coupon_text")),
            "rating_rank": rating_rank(F.col("rating")),
        }
    )
