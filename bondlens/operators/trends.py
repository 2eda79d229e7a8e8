"""Trend series of the history: min-max scaling and chart coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bondlens.functions.formatting import half_up_text_1

TREND_METRICS = ("price_median", "dl_median", "dl130_count")
CHART_SIZES = ((300, 60), (620, 160))


def trend_values(history: DataFrame, metrics: tuple[str, ...] = TREND_METRICS) -> DataFrame:
    """One row per metric and recorded date with a non-null value, as a double."""
    long = history.select(
        "snapshot_date",
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
        ).alias("m"),
    ).select("snapshot_date", "m.metric", "m.value")
    return long.where(F.col("value").isNotNull())


def _scaled(value, lo, hi):
    return F.when(hi == lo, F.lit(0.0)).otherwise((value - lo) / (hi - lo))


def normalize_trends(history: DataFrame, metrics: tuple[str, ...] = TREND_METRICS) -> DataFrame:
    """Min-max scaled series per metric; a flat series scales to 0, fewer than two points give none.

    Each series holds one point per recorded day, so a window per metric is small.
    """
    v = trend_values(history, metrics)
    whole = Window.partitionBy("metric")
    ordered = whole.orderBy("snapshot_date")
    out = v.select(
        "metric", "snapshot_date",
        (F.row_number().over(ordered) - 1).alias("i"),
        F.count(F.lit(1)).over(whole).cast("int").alias("n"),
        "value",
        _scaled(F.col("value"), F.min("value").over(whole), F.max("value").over(whole)).alias("scaled"),
    )
    return out.where(F.col("n") >= 2)


def trend_points(trends: DataFrame, sizes: tuple[tuple[int, int], ...] = CHART_SIZES) -> DataFrame:
    """Chart coordinates of each scaled point at each chart size."""
    chart = F.explode(F.array(*[F.struct(F.lit(w).alias("width"), F.lit(h).alias("height")) for w, h in sizes]))
    t = trends.select("*", chart.alias("c")).select("c.width", "c.height", "metric", "snapshot_date", "i", "n", "scaled")
    x = F.lit(8.0) + F.col("i") * (F.col("width") - F.lit(16)) / (F.col("n") - F.lit(1))
    y = F.col("height") - F.lit(8) - F.col("scaled") * (F.col("height") - F.lit(16))
    t = t.select("width", "height", "metric", "snapshot_date", x.cast("double").alias("x"), y.cast("double").alias("y"))
    return t.withColumn("point", F.concat_ws(",", half_up_text_1(F.col("x")), half_up_text_1(F.col("y"))))


def archived_trends(history: DataFrame, metrics: tuple[str, ...] = TREND_METRICS) -> DataFrame:
    """For each recorded day A, the scaled series of the history up to A only.

    Running min, max and count over dates give each archive day's scale. The
    points of a day's series are the first n points of the whole series, so
    they are attached by an equi-join on position; the rows produced are
    exactly the output rows.

    The whole series has one point per metric and calendar day, so it is sent
    to every task. The series of all days together grow with the square of the
    days; they are made where they are needed, by as many tasks as the session
    has for shuffles, and never gathered.
    """
    v = trend_values(history, metrics)
    ordered = Window.partitionBy("metric").orderBy("snapshot_date")
    points = v.select("metric", "snapshot_date", (F.row_number().over(ordered) - 1).alias("i"), "value")

    days = history.select(F.col("snapshot_date").alias("archive_date")).distinct()
    per_metric = days.select("archive_date", F.explode(F.array(*[F.lit(m) for m in metrics])).alias("metric"))
    # The series of A is every point dated on or before A.
    running = per_metric.join(
        points.select("metric", F.col("snapshot_date").alias("archive_date"), "value"),
        ["metric", "archive_date"], "left",
    )
    upto = Window.partitionBy("metric").orderBy("archive_date").rowsBetween(Window.unboundedPreceding, 0)
    scales = running.select(
        "archive_date", "metric",
        F.count("value").over(upto).cast("int").alias("n"),
        F.min("value").over(upto).alias("lo"),
        F.max("value").over(upto).alias("hi"),
    ).where(F.col("n") >= 2)
    tasks = int(history.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    expanded = scales.repartition(tasks, "archive_date").select(
        "archive_date", "metric", "n", "lo", "hi", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("i")
    )
    joined = expanded.join(F.broadcast(points), ["metric", "i"])
    return joined.select(
        "archive_date", "metric", "snapshot_date", "i", "n",
        _scaled(F.col("value"), F.col("lo"), F.col("hi")).alias("scaled"),
    )
