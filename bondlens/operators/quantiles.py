"""Median prices of any span of months from small stored summaries.

A day's prices are summed up in a quantile sketch of a few kilobytes. Sketches
merge without losing accuracy, so a span of any length is answered from the
summaries of its days, and a new day only adds its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Size of a sketch: its ranks are off by about 0.2 % of the prices, well within 1 %.
SKETCH_SIZE = 1600


def price_summaries(universe: DataFrame) -> DataFrame:
    """Per run date the number of its prices and a sketch of them."""
    return universe.where(F.col("price").isNotNull()).groupBy("snapshot_date").agg(
        F.count("price").alias("n_price"), F.kll_sketch_agg_double("price", SKETCH_SIZE).alias("sketch")
    )


def span_medians(summaries: DataFrame, run_dates: DataFrame) -> DataFrame:
    """The median price of every span of calendar months that has prices, both ends included.

    For each first month, one running merge over the months after it gives all
    spans that begin there.
    """
    month = lambda day: F.trunc(day, "month").alias("to_month")
    monthly = summaries.groupBy(month("snapshot_date")).agg(
        F.sum("n_price").alias("n"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("month_sketch")
    )
    months = run_dates.select(month("run_date")).distinct()
    starts = months.agg(F.array_sort(F.collect_list("to_month"))).scalar()
    until = Window.partitionBy("from_month").orderBy("to_month").rowsBetween(Window.unboundedPreceding, 0)
    spans = months.join(monthly, "to_month", "left").withColumn("starts", starts).select(
        "to_month", "n", "month_sketch", F.explode(F.filter("starts", lambda m: m <= F.col("to_month"))).alias("from_month")
    )
    merged = spans.select(
        "from_month", "to_month", F.sum("n").over(until).alias("n_price"),
        F.kll_merge_agg_double("month_sketch", SKETCH_SIZE).over(until).alias("sketch"),
    ).where("n_price > 0")
    return merged.select(
        "from_month", "to_month", "n_price", F.kll_sketch_get_quantile_double("sketch", F.lit(0.5)).alias("price_median_approx")
    )
