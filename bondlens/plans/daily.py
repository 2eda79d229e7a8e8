"""The daily screen over every run date of a capture folder, as lazy DataFrames.

Nothing here runs until an action is taken; each attribute is a plan
built from the operators, so a caller pays only for what it reads and
Catalyst prunes the rest.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bondlens.operators import market, normalize, screen, snapshots, valuation
from bondlens.params import DEFAULT, Params
from bondlens.plans.sizing import broadcast_if_small, tasks_for
from bondlens.sources.tables import Captures


class DailyScreen:
    """Screens every run date of one capture folder."""

    def __init__(self, captures: Captures, p: Params = DEFAULT):
        self.captures = captures
        self.p = p

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str, p: Params = DEFAULT) -> "DailyScreen":
        return cls(Captures(spark, root), p)

    @property
    def spark(self) -> SparkSession:
        return self.captures.spark

    # Typed rows.
    @cached_property
    def quote_rows(self) -> DataFrame:
        c = self.captures
        return normalize.quote_rows(c.quote_capture, c.capture_log)

    @cached_property
    def typed_quotes(self) -> DataFrame:
        return normalize.typed_quotes(self.captures.quote_capture)

    @cached_property
    def terms_rows(self) -> DataFrame:
        c = self.captures
        return normalize.terms_rows(c.terms_capture, c.capture_log, self.p)

    @cached_property
    def terms_valued(self) -> DataFrame:
        return normalize.with_clause_fields(self.terms_rows)

    # Snapshot choice.
    @cached_property
    def resolved(self) -> DataFrame:
        c = self.captures
        return snapshots.resolve_snapshots(c.capture_log, c.run_dates, self.p)

    @cached_property
    def serving(self) -> DataFrame:
        """The chosen runs, broadcast to the row-level joins when their size allows.

        One row per run date, segment and feed: bounded by the calendar and
        the number of segments, never by the number of quote rows. Broadcasting
        it lets quote rows join their run where they are scanned, without a
        shuffle of the raw rows.
        """
        return broadcast_if_small(self.resolved)

    @cached_property
    def daily_quotes(self) -> DataFrame:
        return snapshots.daily_quotes(self.typed_quotes, self.serving)

    @cached_property
    def daily_terms(self) -> DataFrame:
        return snapshots.daily_terms(self.terms_valued, self.serving)

    @cached_property
    def input_check(self) -> DataFrame:
        c = self.captures
        return snapshots.input_check(
            c.quote_run_sizes,
            snapshots.rows_per_run(c.terms_capture.select("capture_id")),
            self.resolved,
            c.run_dates,
        )

    @cached_property
    def tasks(self) -> int:
        """Tasks for a shuffle of the quote rows."""
        return tasks_for(self.captures.quote_capture.count(), self.captures.quote_capture)

    # Valuation and screens.
    @cached_property
    def enriched(self) -> DataFrame:
        return valuation.enriched_bonds(self.daily_quotes, self.terms_valued, self.serving, self.p, tasks=self.tasks)

    @cached_property
    def universe(self) -> DataFrame:
        return screen.tradable_universe(self.enriched)

    @cached_property
    def candidates(self) -> DataFrame:
        return screen.screen_candidates(self.universe, self.p)

    @cached_property
    def watch(self) -> DataFrame:
        return screen.redemption_watch(self.universe, self.p)

    @cached_property
    def ranking(self) -> DataFrame:
        return screen.market_ranking(self.universe)

    @cached_property
    def top_candidates(self) -> DataFrame:
        return screen.top_candidates(self.universe, self.p)

    @cached_property
    def top_watch(self) -> DataFrame:
        return screen.top_watch(self.universe, self.p)

    # Market statistics.
    @cached_property
    def stats(self) -> DataFrame:
        return market.market_stats(self.universe, self.captures.run_dates, self.p)

    @cached_property
    def summary(self) -> DataFrame:
        return market.market_summary(self.stats, self.p)

    def restricted_to(self, dates: DataFrame) -> "DailyScreen":
        """The same screen limited to the given snapshot dates (a one-column frame)."""
        return _Restricted(self, dates)


class _Restricted(DailyScreen):
    """A daily screen whose run calendar is cut down to some dates."""

    def __init__(self, base: DailyScreen, dates: DataFrame):
        super().__init__(base.captures, base.p)
        self._dates = dates.select(F.col("snapshot_date").alias("run_date"))

    @cached_property
    def _run_dates(self) -> DataFrame:
        return self.captures.run_dates.join(self._dates, "run_date", "left_semi")

    @cached_property
    def resolved(self) -> DataFrame:
        return snapshots.resolve_snapshots(self.captures.capture_log, self._run_dates, self.p)

    @cached_property
    def tasks(self) -> int:
        sizes = self.serving.where(F.col("feed") == "quotes").join(self.captures.quote_run_sizes, "capture_id")
        return tasks_for(sizes.agg(F.sum("rows")).first()[0] or 0, sizes)

    @cached_property
    def stats(self) -> DataFrame:
        return market.market_stats(self.universe, self._run_dates, self.p)


class _Known(_Restricted):
    """A daily screen of some dates with other quote runs than those chosen now."""

    def __init__(self, base: DailyScreen, dates: DataFrame, replaced: DataFrame):
        super().__init__(base, dates)
        self._replaced = replaced

    @cached_property
    def resolved(self) -> DataFrame:
        keys = ["snapshot_date", "segment", "feed"]
        now = super().resolved.join(self._replaced.withColumn("feed", F.lit("quotes")).drop("capture_id"), keys, "left")
        late = F.col("late")
        return now.withColumn("capture_id", F.when(late, F.col("known_id")).otherwise(F.col("capture_id"))).withColumn(
            "source_date", F.when(late, F.col("known_date")).otherwise(F.col("source_date"))
        ).where(F.col("capture_id").isNotNull()).drop("late", "known_id", "known_date")


RESTATED = ("tradable_count", "price_median", "dl130_count", "regime", "stay_out")


def late_data_restatement(daily: DailyScreen) -> DataFrame:
    """Per run date, the market figures known when the daily job ran beside the final ones.

    Quote runs with rows that landed after the job ran could not serve then; an
    older board did. Only dates with such a run are screened a second time.
    """
    c = daily.captures
    landings = c.quote_capture.groupBy("capture_id").agg(F.max("landed_at").alias("last_landed"))
    late = snapshots.known_runs(daily.resolved, c.capture_log, landings, c.run_dates).withColumn("late", F.lit(True)).checkpoint()
    per_date = late.groupBy("snapshot_date").agg(F.count("*").alias("late_segments"))
    known = _Known(daily, per_date, late).summary.select("snapshot_date", F.struct(*RESTATED).alias("known"))
    final = daily.summary.select("snapshot_date", F.struct(*RESTATED).alias("final"))
    both = final.join(per_date, "snapshot_date", "left").join(known, "snapshot_date", "left")
    both = both.withColumn("known", F.when(F.col("late_segments") > 0, F.col("known")).otherwise(F.col("final")))
    return both.select(
        "snapshot_date", F.coalesce("late_segments", F.lit(0)).cast("bigint").alias("late_segments"),
        *[x for c in RESTATED for x in (F.col(f"known.{c}").alias(f"known_{c}"), F.col(f"final.{c}"))],
        (~F.col("known").eqNullSafe(F.col("final"))).alias("restated"),
    )
