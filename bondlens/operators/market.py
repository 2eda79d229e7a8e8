"""Daily market statistics over the tradable universe.

All statistics of a date come from one grouped aggregate. Exact medians use
Spark's percentile aggregate, which combines map-side into per-value counts,
so a crowded date shuffles distinct prices, not rows. Dates of the run
calendar with an empty universe still get a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bondlens.functions.parsing import round2
from bondlens.operators.screen import price_premium_ok, rating_ok, size_ok
from bondlens.params import DEFAULT, REGIME_LABELS, Params


def exact_mean(name: str) -> Column:
    """Mean of a price column, summed as decimals so the result is exact and order-free.

    A floating-point sum depends on how rows are split across tasks, which
    can move a mean across a rounding tie; feed prices are short decimals,
    so their decimal sum is exact. If a price is too large for a decimal, that
    group's mean is a plain floating-point one.
    """
    exact = F.col(name).try_cast("decimal(28,10)")
    return F.when(F.count(exact) == F.count(name), F.avg(exact).cast("double")).otherwise(F.avg(name))


def _daily_stats(universe: DataFrame, p: Params) -> DataFrame:
    lo, hi = p.double_low_cuts
    return universe.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("tradable_count"),
        F.median("price").alias("price_median"),
        exact_mean("price").alias("price_mean"),
        F.median("premium").alias("premium_median"),
        F.median("double_low").alias("dl_median"),
        F.count_if(F.col("price") < p.cheap_price).alias("cheap_count"),
        F.count_if(F.col("price") >= p.watch_min_price).alias("watch_count"),
        F.count_if(F.col("double_low") < lo).alias("dl130_count"),
        F.count_if(F.col("double_low") < hi).alias("dl140_count"),
    )


def regime_of(median: Column, p: Params = DEFAULT) -> Column:
    """Regime of a median price; NULL (an empty universe) falls through to 'high'."""
    a, b, c = p.regime_cuts
    return (
        F.when(median < a, F.lit("low"))
        .when(median < b, F.lit("neutral"))
        .when(median < c, F.lit("elevated"))
        .otherwise(F.lit("high"))
    )


def label_of(regime: Column) -> Column:
    """Chinese label text of a regime; NULL for anything else."""
    labels = F.create_map(*[x for k, v in REGIME_LABELS.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(labels, regime)


def stay_out_of(dl130: Column, p: Params = DEFAULT) -> Column:
    """Too few bonds in the whole market score below the double-low cut."""
    return dl130 < p.min_opportunities


def market_stats(universe: DataFrame, run_dates: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Unrounded daily statistics, one row per run date, zero counts on empty dates."""
    days = run_dates.select(F.col("run_date").alias("snapshot_date"))
    s = days.join(_daily_stats(universe, p), "snapshot_date", "left")
    counts = ("tradable_count", "cheap_count", "watch_count", "dl130_count", "dl140_count")
    return s.withColumns({c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in counts})


def market_summary(stats: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """The daily summary: counts, rounded medians and mean, regime and stay-out signal."""
    return stats.select(
        "snapshot_date",
        "tradable_count",
        round2("price_median").alias("price_median"),
        round2("price_mean").alias("price_mean"),
        "cheap_count",
        "watch_count",
        round2("premium_median").alias("premium_median"),
        round2("dl_median").alias("dl_median"),
        "dl130_count",
        "dl140_count",
        regime_of(F.col("price_median"), p).alias("regime"),
        stay_out_of(F.col("dl130_count"), p).alias("stay_out"),
    )


def valuation_regime(stats: DataFrame, p: Params = DEFAULT) -> DataFrame:
    regime = regime_of(F.col("price_median"), p)
    return stats.select("snapshot_date", "price_median", regime.alias("regime"), label_of(regime).alias("label"))


def stay_out_signal(stats: DataFrame, p: Params = DEFAULT) -> DataFrame:
    return stats.select("snapshot_date", "dl130_count", stay_out_of(F.col("dl130_count"), p).alias("stay_out"))


def segment_summary(universe: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Count, exact median price and double-low breadth per run date and segment."""
    return universe.groupBy("snapshot_date", "segment").agg(
        F.count(F.lit(1)).alias("tradable_count"),
        F.median("price").alias("price_median"),
        F.count_if(F.col("double_low") < p.double_low_cuts[0]).alias("dl130_count"),
    )


def approx_market_medians(universe: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate medians for monitoring, rank error at most n / accuracy.

    Uses bounded-size quantile sketches that merge map-side, for when exact
    medians are too costly on very large dates.
    """
    return universe.groupBy("snapshot_date").agg(
        F.count("price").alias("n_price"),
        F.percentile_approx("price", 0.5, accuracy).alias("price_median_approx"),
        F.percentile_approx("double_low", 0.5, accuracy).alias("dl_median_approx"),
    )


def market_cube(universe: DataFrame, stats: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Counts of tradable bonds and candidates by segment, rating and regime, at every level of detail.

    Rows are first counted per bond, so the eight levels are built from one row
    for each bond, rating and regime instead of one for each day.
    """
    by = ("segment", "rating_rank", "regime")
    regimes = stats.select("snapshot_date", regime_of(F.col("price_median"), p).alias("regime"))
    passes = rating_ok(p) & size_ok(p) & price_premium_ok(p)
    per_bond = universe.join(regimes, "snapshot_date").groupBy(*by, F.struct("segment", "code").alias("bond")).agg(
        F.count(F.lit(1)).alias("days"), F.count_if(passes).alias("days_passed")
    )
    level = [(F.grouping(c) == 0).alias(f"by_{name}") for c, name in zip(by, ("segment", "rating", "regime"))]
    cube = per_bond.cube(*by).agg(
        *level, F.sum("days").alias("bond_days"), F.sum("days_passed").alias("candidate_days"), F.count_distinct("bond").alias("bonds")
    )
    return cube.select("by_segment", "by_rating", "by_regime", *by, "bond_days", "candidate_days", "bonds")
