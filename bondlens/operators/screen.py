"""The tradable universe, the three screens, and the ranked daily lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from bondlens.params import DEFAULT, LIST_COLUMNS, Params

UNIVERSE_COLUMNS = (
    "snapshot_date", "segment", "code", "price", "premium", "double_low", "rating_rank", "issue_size",
)


def tradable_universe(enriched: DataFrame) -> DataFrame:
    """Quoted, listed bonds with a positive price; repeats stay and count.

    A quote without terms has a NULL listed flag and drops here.
    """
    return enriched.where(F.col("price").isNotNull() & (F.col("price") > 0) & F.col("is_listed"))


def rating_ok(p: Params = DEFAULT) -> Column:
    """Rating AA- or better; an unknown or suffixed rating fails."""
    return F.coalesce(F.col("rating_rank") >= p.min_rating_rank, F.lit(False))


def size_ok(p: Params = DEFAULT) -> Column:
    """Issue size within bounds, inclusive; a missing size counts as 0."""
    return F.coalesce(F.col("issue_size"), F.lit(0.0)).between(p.size_min, p.size_max)


def price_premium_ok(p: Params = DEFAULT) -> Column:
    """Price at most the cap and premium not below the floor; a missing premium counts as 0."""
    return (F.col("price") <= p.candidate_max_price) & (
        F.coalesce(F.col("premium"), F.lit(0.0)) >= p.min_premium
    )


def rating_screen(universe: DataFrame, p: Params = DEFAULT) -> DataFrame:
    return universe.where(rating_ok(p))


def issue_size_screen(universe: DataFrame, p: Params = DEFAULT) -> DataFrame:
    return universe.where(size_ok(p))


def price_premium_screen(universe: DataFrame, p: Params = DEFAULT) -> DataFrame:
    return universe.where(price_premium_ok(p))


# After the documented keys, the other list columns break remaining ties, so
# a ranking never depends on how rows are partitioned; only rows identical
# in every listed column are left in either order.
TIE_BREAK = ("segment", "name", "price", "premium", "rating", "issue_size", "years_left", "anchor", "is_overpriced")


def _then(*first: Column) -> tuple[Column, ...]:
    return (*first, *[F.asc_nulls_last(c) for c in TIE_BREAK])


def by_double_low() -> tuple[Column, ...]:
    """Double-low ascending, missing last, then code."""
    return _then(F.asc_nulls_last("double_low"), F.asc("code"))


def by_price_desc() -> tuple[Column, ...]:
    """Price descending, then code."""
    return _then(F.desc_nulls_last("price"), F.asc("code"))


def ranked(df: DataFrame, order: tuple[Column, ...], cols: tuple[str, ...] = LIST_COLUMNS) -> DataFrame:
    """Number rows 1, 2, ... per run date in the given order, across all segments.

    A date is numbered in one task. It holds one board of each segment, and no
    two segments share a six-digit code, so a date has at most a million bonds
    and the few rows that a board repeats, however many dates there are.
    """
    return df.withColumn("rank", F.row_number().over(_in_order(order, cols))).select(*cols)


def _in_order(order: tuple[Column, ...], cols: tuple[str, ...]) -> WindowSpec:
    # Output columns outside the sort keys break the remaining ties, so the
    # numbering of the selected columns never depends on partitioning.
    order = (*order, *[F.asc_nulls_last(c) for c in cols if c not in ("snapshot_date", "rank", *TIE_BREAK)])
    return Window.partitionBy("snapshot_date").orderBy(*order)


def all_ranks(universe: DataFrame, p: Params = DEFAULT, cols: tuple[str, ...] = LIST_COLUMNS) -> DataFrame:
    """market_ranking with each bond's rank in screen_candidates and redemption_watch, null if it isn't listed there.

    All three are numbered where the rows of a date lie, so rows move once.
    """
    def place(listed: Column, order: tuple[Column, ...]) -> Column:
        so_far = _in_order(order, cols).rowsBetween(Window.unboundedPreceding, 0)
        return F.when(listed, F.count_if(listed).over(so_far)).cast("int")

    return universe.withColumns({
        "watch_rank": place(F.col("price") >= p.watch_min_price, by_price_desc()),
        "rank": F.row_number().over(_in_order(by_double_low(), cols)),
        "candidate_rank": place(rating_ok(p) & size_ok(p) & price_premium_ok(p), by_double_low()),
    }).select(*cols, "candidate_rank", "watch_rank")


def screen_candidates(universe: DataFrame, p: Params = DEFAULT, cols: tuple[str, ...] = LIST_COLUMNS) -> DataFrame:
    """Safe, mid-sized, reasonably priced bonds ranked by lowest double-low; all of them."""
    cands = universe.where(rating_ok(p) & size_ok(p) & price_premium_ok(p))
    return ranked(cands, by_double_low(), cols)


def redemption_watch(universe: DataFrame, p: Params = DEFAULT, cols: tuple[str, ...] = LIST_COLUMNS) -> DataFrame:
    """Bonds priced at or above the watch floor, highest price first."""
    watch = universe.where(F.col("price") >= p.watch_min_price)
    return ranked(watch, by_price_desc(), cols)


def market_ranking(universe: DataFrame, cols: tuple[str, ...] = LIST_COLUMNS) -> DataFrame:
    """The whole tradable market of each run date ranked by double-low."""
    return ranked(universe, by_double_low(), cols)


def top_ranked(df: DataFrame, order: tuple[Column, ...], k: int) -> DataFrame:
    """The first k rows per run date.

    The rank filter sits right on the window so Spark plans a per-partition
    group limit before the shuffle: each task forwards at most k rows per date.
    """
    w = Window.partitionBy("snapshot_date").orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(*LIST_COLUMNS)


def top_candidates(universe: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """The first candidates of each run date."""
    cands = universe.where(rating_ok(p) & size_ok(p) & price_premium_ok(p))
    return top_ranked(cands, by_double_low(), p.top_candidates)


def top_watch(universe: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """The highest-priced bonds of each run date's watch list."""
    return top_ranked(universe.where(F.col("price") >= p.watch_min_price), by_price_desc(), p.top_watch)


DISCOUNT_COLUMNS = (
    "snapshot_date", "rank", "segment", "code", "name", "price", "anchor", "buy_ceiling", "anchor_source",
    "to_ceiling", "headroom", "double_low", "is_overpriced",
)


def anchor_discount_ranking(universe: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Candidates with a positive anchor ranked by price over buy ceiling, cheapest first.

    to_ceiling is price / buy_ceiling (below 1 means under the ceiling) and
    headroom is buy_ceiling - price; ties go by code. Ranking by the ratio to
    the ceiling is ranking by the ratio to the anchor, since the buffer is a
    fixed factor.
    """
    cands = universe.where(rating_ok(p) & size_ok(p) & price_premium_ok(p) & (F.col("anchor") > 0))
    valued = cands.withColumns({
        "to_ceiling": F.col("price") / F.col("buy_ceiling"),
        "headroom": F.col("buy_ceiling") - F.col("price"),
    })
    order = _then(F.asc("to_ceiling"), F.asc("code"))
    return ranked(valued, order, DISCOUNT_COLUMNS)


ATTRITION_COLUMNS = (
    "snapshot_date", "tradable", "rating_fail", "size_fail", "price_premium_fail",
    "after_rating", "after_size", "candidates",
)


def screen_attrition(universe: DataFrame, run_dates: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Per run date, how many tradable bonds each screen rejects and how many survive each stage.

    The *_fail counts test every screen on the whole universe, so a bond
    failing two screens counts in both; the funnel applies the screens in
    order: rating, then issue size, then price and premium, whose last
    stage is the candidate list. One grouped aggregate per date, combined
    map-side; dates with an empty universe get zeros.
    """
    counts = universe.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("tradable"),
        F.count_if(~rating_ok(p)).alias("rating_fail"),
        F.count_if(~size_ok(p)).alias("size_fail"),
        F.count_if(~price_premium_ok(p)).alias("price_premium_fail"),
        F.count_if(rating_ok(p)).alias("after_rating"),
        F.count_if(rating_ok(p) & size_ok(p)).alias("after_size"),
        F.count_if(rating_ok(p) & size_ok(p) & price_premium_ok(p)).alias("candidates"),
    )
    days = run_dates.select(F.col("run_date").alias("snapshot_date"))
    out = days.join(counts, "snapshot_date", "left")
    return out.select(
        "snapshot_date", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ATTRITION_COLUMNS[1:]]
    )
