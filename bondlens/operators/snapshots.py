"""Which scrape run serves each run date, and the rows it contributes.

A run date is served by the newest complete run of its segment and feed
that started no later than the valuation time (run date at 14:00). This is
a backward as-of join. It is planned as ranges instead of pairs: each run
covers the days from its own start up to the start of the next run, the
days are generated with ``sequence`` and equi-joined to the run calendar.
The generated rows are exactly the output rows, so no pairs are ever built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bondlens.params import DEFAULT, Params

FEEDS = ("quotes", "terms")


def _first_day_serving(ts, hour: int):
    """First day whose valuation time (day at `hour`) is at or after ts."""
    shifted = ts - F.make_dt_interval(F.lit(0), F.lit(hour))
    day = F.to_date(shifted)
    return F.when(shifted == day.cast("timestamp_ntz"), day).otherwise(F.date_add(day, 1))


def _day_range(start, end):
    """All days from start to end inclusive; empty when start is after end."""
    return F.when(start <= end, F.sequence(start, end)).otherwise(F.array().cast("array<date>"))


def coverage(capture_log: DataFrame, run_dates: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Every (run date, segment, feed) with the run serving it, NULL where none can.

    Rows with a NULL capture_id are the days before a segment's first usable
    run. Days outside the run calendar are dropped by the final equi-join.
    """
    first_run_day = run_dates.select(F.min("run_date")).scalar()
    last_run_day = run_dates.select(F.max("run_date")).scalar()

    pairs = (
        capture_log.select("segment")
        .distinct()
        .select("segment", F.explode(F.array(*[F.lit(f) for f in FEEDS])).alias("feed"))
    )
    complete = capture_log.where(
        (F.col("status") == "complete") & F.col("feed").isin(*FEEDS)
    ).select("segment", "feed", "capture_id", "started_at")

    by_start = Window.partitionBy("segment", "feed").orderBy("started_at", "capture_id")
    runs = complete.select(
        "segment",
        "feed",
        "capture_id",
        "started_at",
        _first_day_serving(F.col("started_at"), p.valuation_hour).alias("from_day"),
        F.date_sub(
            _first_day_serving(F.lead("started_at").over(by_start), p.valuation_hour), 1
        ).alias("to_day"),
    )
    served = runs.select(
        "segment",
        "feed",
        "capture_id",
        "started_at",
        F.explode(
            _day_range(
                F.greatest("from_day", first_run_day),
                F.least(F.coalesce("to_day", last_run_day), last_run_day),
            )
        ).alias("snapshot_date"),
    )

    first_served = complete.groupBy("segment", "feed").agg(
        F.min(_first_day_serving(F.col("started_at"), p.valuation_hour)).alias("first_day")
    )
    gaps = pairs.join(first_served, ["segment", "feed"], "left").select(
        "segment",
        "feed",
        F.lit(None).cast("bigint").alias("capture_id"),
        F.lit(None).cast("timestamp_ntz").alias("started_at"),
        F.explode(
            _day_range(
                first_run_day,
                F.least(F.coalesce(F.date_sub("first_day", 1), last_run_day), last_run_day),
            )
        ).alias("snapshot_date"),
    )
    days = run_dates.select(F.col("run_date").alias("snapshot_date"))
    return served.unionByName(gaps).join(days, "snapshot_date")


def _with_source(df: DataFrame, p: Params) -> DataFrame:
    source_date = F.to_date("started_at")
    return df.select(
        "snapshot_date",
        "segment",
        "feed",
        "capture_id",
        source_date.alias("source_date"),
        F.datediff("snapshot_date", source_date).alias("age_days"),
        F.make_timestamp_ntz(
            F.year("snapshot_date"), F.month("snapshot_date"), F.dayofmonth("snapshot_date"),
            F.lit(p.valuation_hour), F.lit(0), F.lit(0),
        ).alias("as_of"),
    )


def resolve_snapshots(capture_log: DataFrame, run_dates: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """The run whose whole snapshot serves each run date, segment and feed.

    Data of any age may serve; a run started after the valuation time never
    does; partial and failed runs are never chosen; ties on start go to the
    larger capture id. Triples with no usable run give no row.
    """
    cov = coverage(capture_log, run_dates, p).where(F.col("capture_id").isNotNull())
    return _with_source(cov, p)


def stale_snapshot_days(capture_log: DataFrame, run_dates: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Run dates served by older data, and run dates with no usable run at all."""
    cov = _with_source(coverage(capture_log, run_dates, p), p)
    stale = cov.where(F.col("capture_id").isNull() | (F.col("source_date") < F.col("snapshot_date")))
    return stale.select("snapshot_date", "segment", "feed", "capture_id", "source_date", "age_days")


def daily_quotes(quotes: DataFrame, resolved: DataFrame) -> DataFrame:
    """Every typed row of the quote run chosen for each run date and segment.

    A run serving several dates contributes its rows to each of them.
    """
    chosen = resolved.where(F.col("feed") == "quotes").select(
        "snapshot_date", "segment", "source_date", "as_of", "capture_id"
    )
    return chosen.join(quotes.drop("captured_at"), "capture_id").select(
        "snapshot_date", "segment", "source_date", "as_of", "capture_id", *[
            c for c in quotes.columns if c not in ("capture_id", "captured_at")
        ]
    )


def daily_terms(terms: DataFrame, resolved: DataFrame) -> DataFrame:
    """Every terms row of the terms run chosen for each run date and segment."""
    chosen = resolved.where(F.col("feed") == "terms").select("snapshot_date", "segment", "as_of", "capture_id")
    return chosen.join(terms.drop("segment"), "capture_id")


def input_check(quotes_per_run: DataFrame, terms_per_run: DataFrame, resolved: DataFrame,
                run_dates: DataFrame) -> DataFrame:
    """Per run date, whether both quotes and terms exist after fallback.

    Rows are counted per run once and attached to the dates each run
    serves, so the check never materializes the daily boards.
    """
    counts = quotes_per_run.select("capture_id", F.col("rows").alias("q")).unionByName(
        terms_per_run.select("capture_id", F.col("rows").alias("t")), allowMissingColumns=True
    )
    per_date = (
        resolved.join(counts, "capture_id", "left")
        .groupBy("snapshot_date")
        .agg(
            F.coalesce(F.sum(F.when(F.col("feed") == "quotes", F.col("q"))), F.lit(0)).alias("quote_rows"),
            F.coalesce(F.sum(F.when(F.col("feed") == "terms", F.col("t"))), F.lit(0)).alias("terms_rows"),
            F.min(F.when(F.col("feed") == "quotes", F.col("source_date"))).alias("quote_source_date"),
            F.min(F.when(F.col("feed") == "terms", F.col("source_date"))).alias("terms_source_date"),
        )
    )
    days = run_dates.select(F.col("run_date").alias("snapshot_date"))
    out = days.join(per_date, "snapshot_date", "left")
    return out.select(
        "snapshot_date",
        F.coalesce("quote_rows", F.lit(0)).cast("bigint").alias("quote_rows"),
        F.coalesce("terms_rows", F.lit(0)).cast("bigint").alias("terms_rows"),
        "quote_source_date",
        "terms_source_date",
        ((F.coalesce("quote_rows", F.lit(0)) > 0) & (F.coalesce("terms_rows", F.lit(0)) > 0)).alias("ok"),
    )


def rows_per_run(df: DataFrame) -> DataFrame:
    """Row count of each capture run."""
    return df.groupBy("capture_id").agg(F.count(F.lit(1)).alias("rows"))


# Sources of a quote board, first choice first: live mirrors, the saved snapshot, legacy files.
SOURCE_PRIORITY = ("mirror-a", "mirror-b", "mirror-c", "cache", "legacy")


def failover_runs(capture_log: DataFrame, runs_with_rows: DataFrame, run_dates: DataFrame,
                  p: Params = DEFAULT) -> DataFrame:
    """The quote run that source priority picks for each run date and segment.

    Of the newest day with a run that started in time and has rows, the first
    source in priority order serves, by its latest run, complete or not. Boards
    are never blended. Each day has at most two winners: one among the runs up
    to the valuation time, which serves the day itself, and one among all its
    runs, which serves the days until the next winner.
    """
    order = F.create_map(*[x for i, s in enumerate(SOURCE_PRIORITY) for x in (F.lit(s), F.lit(-i))])
    day = F.to_date("started_at")
    runs = capture_log.where((F.col("feed") == "quotes") & F.col("source").isin(*SOURCE_PRIORITY))
    runs = runs.join(runs_with_rows, "capture_id", "left_semi").select(
        "segment", day.alias("source_date"),
        (_first_day_serving(F.col("started_at"), p.valuation_hour) == day).alias("in_time"),
        F.struct(F.element_at(order, F.col("source")).alias("priority"), "started_at", "capture_id", "source").alias("run"),
    )
    days = runs.groupBy("segment", "source_date").agg(
        F.max(F.when(F.col("in_time"), F.col("run"))).alias("same_day"), F.max("run").alias("later")
    )
    by_day = Window.partitionBy("segment").orderBy("source_date")
    first, last = run_dates.select(F.min("run_date")).scalar(), run_dates.select(F.max("run_date")).scalar()
    next_start = F.lead(F.when(F.col("same_day").isNotNull(), F.date_sub("source_date", 1)).otherwise(F.col("source_date")))
    days = days.withColumn("until", F.coalesce(next_start.over(by_day), last))
    own = F.when(F.col("same_day").isNotNull(), F.array("source_date")).otherwise(F.array().cast("array<date>"))
    after = _day_range(F.greatest(F.date_add("source_date", 1), first), F.least("until", last))
    served = days.select("segment", "source_date", F.col("same_day").alias("run"), F.explode(own).alias("snapshot_date")).unionByName(
        days.select("segment", "source_date", F.col("later").alias("run"), F.explode(after).alias("snapshot_date"))
    )
    return served.join(run_dates.select(F.col("run_date").alias("snapshot_date")), "snapshot_date").select(
        "snapshot_date", "segment", "source_date", "run.source", "run.capture_id"
    )


def known_runs(resolved: DataFrame, capture_log: DataFrame, quote_landings: DataFrame, run_dates: DataFrame) -> DataFrame:
    """The quote runs of resolve_snapshots that had landed too late for their run date, with the run known then.

    quote_landings: last_landed per capture_id. known_id is the newest complete
    run of the segment whose rows had all landed when the daily job ran, null if
    there was none. Only late choices look back, each through its segment's list
    of runs, so no pairs of dates and runs are made.
    """
    landed = capture_log.where((F.col("feed") == "quotes") & (F.col("status") == "complete")).join(
        quote_landings, "capture_id", "left"
    )
    chosen = resolved.where(F.col("feed") == "quotes").join(
        run_dates.select(F.col("run_date").alias("snapshot_date"), "run_at"), "snapshot_date"
    )
    late = chosen.join(landed.select("capture_id", "last_landed"), "capture_id").where(F.col("last_landed") > F.col("run_at"))
    runs = landed.groupBy("segment").agg(
        F.sort_array(F.collect_list(F.struct("started_at", "capture_id", "last_landed")), asc=False).alias("runs")
    )
    known = F.filter("runs", lambda r: (r.started_at <= F.col("as_of")) & (r.last_landed.isNull() | (r.last_landed <= F.col("run_at"))))
    return late.join(runs, "segment").select(
        "snapshot_date", "segment", "capture_id", F.get(known, 0).alias("known")
    ).select("snapshot_date", "segment", "capture_id", F.col("known.capture_id").alias("known_id"), F.to_date("known.started_at").alias("known_date"))
