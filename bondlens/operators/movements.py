"""Changes over time: flag flips, candidate tenure and streaks, top-list turnover and rating moves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bondlens.plans.sizing import broadcast_if_small


def overpriced_flag_flips(universe: DataFrame, tasks: int) -> DataFrame:
    """Bonds whose overpriced flag changed from one tradable date to the next.

    The rows of a bond are brought together once, in one of so many tasks.
    """
    bonds = universe.select("snapshot_date", "segment", "code", "is_overpriced", "price").repartition(tasks, "segment", "code")
    per_day = bonds.groupBy("snapshot_date", "segment", "code").agg(
        F.bool_or("is_overpriced").alias("flag"), F.max("price").alias("price")
    )
    w = Window.partitionBy("segment", "code").orderBy("snapshot_date")
    pairs = per_day.select(
        "segment", "code",
        F.lag("snapshot_date").over(w).alias("prev_date"), "snapshot_date",
        F.lag("flag").over(w).alias("prev_flag"), "flag",
        F.lag("price").over(w).alias("prev_price"), "price",
    )
    return pairs.where(F.col("prev_date").isNotNull() & (F.col("prev_flag") != F.col("flag")))


def candidate_days(candidates: DataFrame, top_k: int = 20) -> DataFrame:
    """How often and how long each bond was a candidate."""
    per_day = candidates.groupBy("segment", "code", "snapshot_date").agg(F.min("rank").alias("best"))
    return per_day.groupBy("segment", "code").agg(
        F.count(F.lit(1)).alias("days"),
        F.min("snapshot_date").alias("first_date"),
        F.max("snapshot_date").alias("last_date"),
        F.min("best").cast("int").alias("best_rank"),
        F.count_if(F.col("best") <= top_k).alias("top20_days"),
    )


def top20_turnover(top_cands: DataFrame, run_dates: DataFrame) -> DataFrame:
    """Entries into, exits from and stays in the top list between consecutive run dates.

    Each pair on a date is matched to the same pair on the next run date by
    an equi-join on the shifted date, then counted per date.
    """
    order = Window.orderBy("run_date")
    steps = run_dates.select(
        F.lag("run_date").over(order).alias("prev_date"), F.col("run_date").alias("snapshot_date")
    ).where(F.col("prev_date").isNotNull())
    on_day = top_cands.select("snapshot_date", "segment", "code").distinct()
    before = on_day.join(steps, on_day.snapshot_date == steps.prev_date).select(
        steps.snapshot_date, on_day.segment, on_day.code, F.lit(True).alias("before")
    )
    now = on_day.join(steps.select("snapshot_date"), "snapshot_date", "left_semi").withColumn("now", F.lit(True))
    both = now.join(before, ["snapshot_date", "segment", "code"], "full")
    counts = both.groupBy("snapshot_date").agg(
        F.count_if(F.col("now") & F.col("before").isNull()).alias("entered"),
        F.count_if(F.col("before") & F.col("now").isNull()).alias("exited"),
        F.count_if(F.col("now") & F.col("before")).alias("kept"),
    )
    out = steps.select("snapshot_date").join(counts, "snapshot_date", "left")
    return out.select(
        "snapshot_date", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("entered", "exited", "kept")]
    )


def rating_migrations(terms_valued: DataFrame, capture_log: DataFrame) -> DataFrame:
    """Rating rank changes of each bond between consecutive complete terms runs of its segment."""
    runs = capture_log.where((F.col("feed") == "terms") & (F.col("status") == "complete")).select(
        "capture_id", F.col("segment").alias("run_segment"), "started_at"
    )
    per_run = (
        terms_valued.where(F.col("rating_rank").isNotNull())
        .join(runs, "capture_id")
        .groupBy("run_segment", "code", "capture_id", "started_at")
        .agg(F.min("rating_rank").alias("rank"))
    )
    w = Window.partitionBy("run_segment", "code").orderBy("started_at", "capture_id")
    pairs = per_run.select(
        F.col("run_segment").alias("segment"), "code",
        F.lag("capture_id").over(w).alias("prev_capture_id"), "capture_id",
        F.lag("rank").over(w).alias("prev_rank"), "rank",
    )
    moved = pairs.where(F.col("prev_capture_id").isNotNull() & (F.col("prev_rank") != F.col("rank")))
    return moved.withColumn(
        "direction", F.when(F.col("rank") < F.col("prev_rank"), F.lit("down")).otherwise(F.lit("up"))
    ).withColumn("prev_rank", F.col("prev_rank").cast("int")).withColumn("rank", F.col("rank").cast("int"))


def candidate_streaks(candidates: DataFrame, run_dates: DataFrame) -> DataFrame:
    """Per bond, its runs of consecutive run dates on the candidate list.

    Run dates are numbered in calendar order; a bond's dates on the list,
    numbered in the same order, form islands where the two numbers keep
    the same difference. Each island is one streak. The longest streak
    wins ties by its later start; the current streak is the one reaching
    the last run date (0 days when the bond is off the list then).

    The calendar numbering is one small window over the run calendar, which
    holds one row per day; the bond-level work is partitioned by bond.
    """
    days = run_dates.select(
        F.col("run_date").alias("snapshot_date"), F.row_number().over(Window.orderBy("run_date")).alias("day_no")
    )
    last_day = days.select(F.max("day_no")).scalar()
    on_list = candidates.select("segment", "code", "snapshot_date").distinct().join(
        broadcast_if_small(days), "snapshot_date"
    )
    w = Window.partitionBy("segment", "code").orderBy("day_no")
    islands = on_list.withColumn("island", F.col("day_no") - F.row_number().over(w))
    streaks = islands.groupBy("segment", "code", "island").agg(
        F.count(F.lit(1)).alias("days"),
        F.min("snapshot_date").alias("start_date"),
        F.max("snapshot_date").alias("end_date"),
        F.max("day_no").alias("last_no"),
    )
    per_bond = streaks.groupBy("segment", "code").agg(
        F.count(F.lit(1)).alias("streaks"),
        F.max(F.struct("days", "start_date", "end_date")).alias("longest"),
        F.coalesce(F.max(F.when(F.col("last_no") == last_day, F.col("days"))), F.lit(0)).alias("current_days"),
    )
    return per_bond.select(
        "segment", "code", "streaks",
        F.col("longest.days").alias("longest_days"),
        F.col("longest.start_date").alias("longest_start"),
        F.col("longest.end_date").alias("longest_end"),
        F.col("current_days").cast("bigint").alias("current_days"),
        (F.col("current_days") > 0).alias("running"),
    )
