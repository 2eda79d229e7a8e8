"""Entry points: one function per query, each taking a session and a capture folder.

Each function reads the folder's raw tables (``<root>/<table>.parquet``)
and returns a lazy DataFrame. Write jobs write into a fresh folder under
the session's shared checkpoint folder and return what reads back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bondlens.functions.parsing import pad_code
from bondlens.functions.rating import rating_rank as rank_of_rating
from bondlens.operators import history as hist
from bondlens.operators import market, monitoring, movements, normalize, price_paths, quantiles, reports, screen, skyline, snapshots
from bondlens.operators import strategy, trends
from bondlens.operators import valuation, versions, yields
from bondlens.params import DEFAULT
from bondlens.plans import backfill, compaction, daily
from bondlens.plans.daily import DailyScreen
from bondlens.plans.sizing import broadcast_if_small
from bondlens.sources import store
from bondlens.sources.history_store import append_history, read_history, read_history_csv, write_history_csv
from bondlens.sources.tables import Captures
from bondlens.sources.workspace import new_run_dir, stored
from bondlens.streaming import call_watch, incremental, late_pages, markers


def _screen(spark: SparkSession, root: str) -> DailyScreen:
    return DailyScreen.from_folder(spark, root)


def _universe_cols(df: DataFrame) -> DataFrame:
    return df.select(*screen.UNIVERSE_COLUMNS)


# Typed rows and snapshot choice.

def quote_rows(spark: SparkSession, root: str) -> DataFrame:
    """Typed quote rows of every landed quote page row."""
    return _screen(spark, root).quote_rows


def terms_rows(spark: SparkSession, root: str) -> DataFrame:
    """Typed bond-terms rows of every terms scrape row."""
    return _screen(spark, root).terms_rows


def issue_size_unit(spark: SparkSession, root: str) -> DataFrame:
    """Per terms scrape, the median raw issue size and its unit divisor."""
    return normalize.issue_size_unit(Captures(spark, root).terms_capture)


def resolve_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """The scrape run serving each run date, segment and feed."""
    return _screen(spark, root).resolved


def daily_quotes(spark: SparkSession, root: str) -> DataFrame:
    """The quote board used for each run date."""
    return _screen(spark, root).daily_quotes


def daily_terms(spark: SparkSession, root: str) -> DataFrame:
    """The bond terms valid on each run date."""
    return _screen(spark, root).daily_terms.select(
        "snapshot_date", "segment", "as_of", "capture_id", "code", "short_name", "rating", "rating_rank",
        "term", "issue_size", "start_ts", "expire_ts", "is_listed", "redeem_price", "coupons",
    )


def input_check(spark: SparkSession, root: str) -> DataFrame:
    """Per run date, whether quotes and terms both exist after fallback."""
    return _screen(spark, root).input_check


def stale_snapshot_days(spark: SparkSession, root: str) -> DataFrame:
    """Run dates served by older fallback data or by none."""
    c = Captures(spark, root)
    return snapshots.stale_snapshot_days(c.capture_log, c.run_dates)


# Clause fields and valuation.

def redemption_price(spark: SparkSession, root: str) -> DataFrame:
    """Maturity redemption price read out of each terms row's clauses."""
    return _screen(spark, root).terms_valued.select("capture_id", "code", "redeem_price")


def coupon_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Yearly coupon schedule read out of each terms row's coupon clause."""
    return _screen(spark, root).terms_valued.select(
        "capture_id", "code", "coupons", F.size("coupons").alias("n_coupons")
    )


def rating_rank(spark: SparkSession, root: str) -> DataFrame:
    """Rank of each terms row's rating on the 19-step scale."""
    return _screen(spark, root).terms_valued.select("capture_id", "code", "rating", "rating_rank")


def remaining_coupons(spark: SparkSession, root: str) -> DataFrame:
    """Coupons still to be paid for each bond's terms on each run date."""
    return valuation.remaining_coupon_rows(_screen(spark, root).daily_terms)


def years_left(spark: SparkSession, root: str) -> DataFrame:
    """Years to maturity for each bond's terms on each run date."""
    return valuation.years_left_rows(_screen(spark, root).daily_terms)


def double_low(spark: SparkSession, root: str) -> DataFrame:
    """Double-low score of each quoted bond on each run date."""
    q = _screen(spark, root).daily_quotes
    return q.select(
        "snapshot_date", "segment", "code", "price", "premium",
        valuation.double_low(F.col("price"), F.col("premium")).alias("double_low"),
    )


def enriched_bonds(spark: SparkSession, root: str) -> DataFrame:
    """Every quoted bond of every run date joined to its terms and valued."""
    return _screen(spark, root).enriched


def anchor_sources(spark: SparkSession, root: str) -> DataFrame:
    """Tradable bonds per run date by how their anchor was found."""
    return valuation.anchor_sources(_screen(spark, root).universe)


def quotes_without_terms(spark: SparkSession, root: str) -> DataFrame:
    """Quoted bonds that find no terms on their run date."""
    s = _screen(spark, root)
    return valuation.quotes_without_terms(s.daily_quotes, s.terms_valued, s.resolved)


# Screens and lists.

def tradable_universe(spark: SparkSession, root: str) -> DataFrame:
    """Quoted, listed bonds with a positive price, per run date."""
    return _universe_cols(_screen(spark, root).universe)


def rating_screen(spark: SparkSession, root: str) -> DataFrame:
    """Tradable bonds rated AA- or better."""
    return _universe_cols(screen.rating_screen(_screen(spark, root).universe))


def issue_size_screen(spark: SparkSession, root: str) -> DataFrame:
    """Tradable bonds with an issue size from 2 to 30 hundred-million yuan."""
    return _universe_cols(screen.issue_size_screen(_screen(spark, root).universe))


def price_premium_screen(spark: SparkSession, root: str) -> DataFrame:
    """Tradable bonds priced at most 130 with a premium not below zero."""
    return _universe_cols(screen.price_premium_screen(_screen(spark, root).universe))


def screen_candidates(spark: SparkSession, root: str) -> DataFrame:
    """The ranked candidate list of each run date, every candidate included."""
    return _screen(spark, root).candidates


def screen_attrition(spark: SparkSession, root: str) -> DataFrame:
    """Per run date, tradable bonds rejected by each screen and left after each stage."""
    s = _screen(spark, root)
    return screen.screen_attrition(s.universe, s.captures.run_dates, s.p)


def redemption_watch(spark: SparkSession, root: str) -> DataFrame:
    """High-priced bonds at risk of an early call, highest price first."""
    return _screen(spark, root).watch


def market_ranking(spark: SparkSession, root: str) -> DataFrame:
    """The whole tradable market of each run date ranked by double-low."""
    return _screen(spark, root).ranking


def top_candidates(spark: SparkSession, root: str) -> DataFrame:
    """The first 20 candidates of each run date."""
    return _screen(spark, root).top_candidates


def top_watch(spark: SparkSession, root: str) -> DataFrame:
    """The 10 highest-priced bonds of each run date's watch list."""
    return _screen(spark, root).top_watch


# Market statistics.

def tradable_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of tradable bonds on each run date."""
    return _screen(spark, root).stats.select("snapshot_date", "tradable_count")


def market_medians(spark: SparkSession, root: str) -> DataFrame:
    """Exact medians of price, premium and double-low per run date."""
    return _screen(spark, root).stats.select("snapshot_date", "price_median", "premium_median", "dl_median")


def mean_price(spark: SparkSession, root: str) -> DataFrame:
    """Mean price of each run date's tradable market."""
    return _screen(spark, root).stats.select("snapshot_date", "price_mean")


def threshold_counts(spark: SparkSession, root: str) -> DataFrame:
    """Cheap, call-watch and double-low breadth counts per run date."""
    return _screen(spark, root).stats.select(
        "snapshot_date", "cheap_count", "watch_count", "dl130_count", "dl140_count"
    )


def valuation_regime(spark: SparkSession, root: str) -> DataFrame:
    """Valuation regime of each run date from the unrounded median price."""
    return market.valuation_regime(_screen(spark, root).stats)


def stay_out_signal(spark: SparkSession, root: str) -> DataFrame:
    """Stay-out signal of each run date."""
    return market.stay_out_signal(_screen(spark, root).stats)


def market_summary(spark: SparkSession, root: str) -> DataFrame:
    """The daily market summary."""
    return _screen(spark, root).summary


def headline_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Six headline figures per run date as metric and value rows."""
    return reports.headline_metrics(_screen(spark, root).summary)


def segment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count, median price and double-low breadth per run date and segment."""
    return market.segment_summary(_screen(spark, root).universe)


def approx_market_medians(spark: SparkSession, root: str) -> DataFrame:
    """Approximate medians of price and double-low per run date."""
    return market.approx_market_medians(_screen(spark, root).universe)


def display_columns(spark: SparkSession, root: str) -> DataFrame:
    """Text cells of the two daily top lists."""
    s = _screen(spark, root)
    return reports.display_columns(s.top_candidates, s.top_watch)


def daily_digest(spark: SparkSession, root: str) -> DataFrame:
    """One alert per run date with stance, title and body."""
    return reports.daily_digest(_screen(spark, root).summary)


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The newest screened day's headline figures and both top lists."""
    whole = _screen(spark, root)
    newest = whole.captures.run_dates.agg(F.max("run_date").alias("snapshot_date"))
    universe = stored(whole.restricted_to(newest).universe.select(*store.STORED_UNIVERSE), "latest_snapshot")
    summary = market.market_summary(market.market_stats(universe, newest.select(F.col("snapshot_date").alias("run_date"))))
    return reports.front_page_rows(reports.headline_metrics(summary), screen.top_candidates(universe), screen.top_watch(universe))


# Changes over time and scrape checks.

def overpriced_flag_flips(spark: SparkSession, root: str) -> DataFrame:
    """Bonds whose overpriced flag changed between consecutive tradable dates."""
    s = _screen(spark, root)
    return movements.overpriced_flag_flips(s.universe, s.tasks)


def candidate_days(spark: SparkSession, root: str) -> DataFrame:
    """How often and how long each bond was a candidate."""
    return movements.candidate_days(_screen(spark, root).candidates, DEFAULT.top_candidates)


def candidate_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Each bond's longest and current run of consecutive run dates on the candidate list."""
    s = _screen(spark, root)
    return movements.candidate_streaks(s.candidates, s.captures.run_dates)


def anchor_discount_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Candidates ranked by price over buy ceiling, cheapest against their own anchor first."""
    s = _screen(spark, root)
    return screen.anchor_discount_ranking(s.universe)


def top20_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Entries into and exits from the top 20 between consecutive run dates."""
    s = _screen(spark, root)
    return movements.top20_turnover(s.top_candidates, s.captures.run_dates)


def rating_migrations(spark: SparkSession, root: str) -> DataFrame:
    """Rating rank changes between consecutive complete terms scrapes."""
    s = _screen(spark, root)
    return movements.rating_migrations(s.terms_valued, s.captures.capture_log)


def clause_parse_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per terms scrape, how many rows yield each clause-based input."""
    return monitoring.clause_parse_coverage(_screen(spark, root).terms_valued)


def landing_latency(spark: SparkSession, root: str) -> DataFrame:
    """How late quote rows land after capture, per run."""
    c = Captures(spark, root)
    return monitoring.landing_latency(c.quote_capture, c.capture_log)


def _stored_audit(s: DailyScreen, out: str) -> DataFrame:
    monitoring.capture_audit(s.typed_quotes, s.captures.capture_log).write.parquet(f"{out}/audit")
    return s.spark.read.parquet(f"{out}/audit")


def capture_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every quote run's landed pages checked against its log; untrusted rows quarantined."""
    s, out = _screen(spark, root), new_run_dir(spark, "capture_audit")
    audit = _stored_audit(s, out)
    monitoring.quarantine(s.captures.quote_capture, audit).write.parquet(f"{out}/quarantine")
    return audit


def quarantine_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw quote rows of every scrape run the capture audit does not trust, with the run's verdict."""
    s = _screen(spark, root)
    return monitoring.quarantine(s.captures.quote_capture, _stored_audit(s, new_run_dir(spark, "quarantine_rows")))


def terms_versions(spark: SparkSession, root: str) -> DataFrame:
    """Each bond's terms as versions with the period in which they held."""
    s = _screen(spark, root)
    terms = s.terms_rows.withColumn("rating_rank", rank_of_rating(F.col("rating")))
    return versions.terms_versions(terms, s.captures.capture_log)


def failover_board(spark: SparkSession, root: str) -> DataFrame:
    """The quote board of each run date by source priority: live mirrors, saved snapshot, legacy files."""
    s = _screen(spark, root)
    c = s.captures
    landed = stored(c.quote_run_sizes, "failover_board")
    runs = snapshots.failover_runs(c.capture_log, landed, c.run_dates)
    board = broadcast_if_small(runs).join(s.typed_quotes.drop("captured_at"), "capture_id")
    first = ["snapshot_date", "segment", "source_date", "source", "capture_id"]
    return board.select(*first, *[x for x in board.columns if x not in first])


def call_trigger_progress(spark: SparkSession, root: str) -> DataFrame:
    """How near each bond is to an early call on each trading day."""
    s = _screen(spark, root)
    return strategy.call_trigger_progress(strategy.trigger_met(s.typed_quotes), stored(s.captures.quote_run_sizes, "call_trigger_progress"), s.resolved)


def double_low_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Returns of holding the top candidates from run to run, beside those of the whole market."""
    run_dates = Captures(spark, root).run_dates
    universe = _stored_universe(spark, root, "double_low_backtest")
    signals = market.stay_out_signal(market.market_stats(universe, run_dates))
    return strategy.double_low_backtest(universe, screen.top_candidates(universe), signals, run_dates)


def late_data_restatement(spark: SparkSession, root: str) -> DataFrame:
    """Market figures known when each daily job ran beside the final ones."""
    return daily.late_data_restatement(_screen(spark, root))


def report_columns_cn(spark: SparkSession, root: str) -> DataFrame:
    """The candidates of every run date under the Chinese labels that report readers know."""
    s = _screen(spark, root)
    ranked = screen.screen_candidates(s.universe, cols=store.CSV_COLUMNS)
    return reports.report_columns(ranked, "cn", keep=("snapshot_date", "rank"))


def market_cube(spark: SparkSession, root: str) -> DataFrame:
    """Tradable bonds and candidates by segment, rating and regime, with every subtotal."""
    run_dates = Captures(spark, root).run_dates
    universe = _stored_universe(spark, root, "market_cube")
    return market.market_cube(universe, market.market_stats(universe, run_dates))


def undominated_bonds(spark: SparkSession, root: str) -> DataFrame:
    """Bonds of each run date that no other beats on price, premium and years left together."""
    return skyline.undominated_bonds(_screen(spark, root).universe)


def price_breaks(spark: SparkSession, root: str) -> DataFrame:
    """Dates on which a bond's price level shifted, with the levels before and after."""
    return price_paths.price_breaks(_screen(spark, root).universe)


def co_moving_bonds(spark: SparkSession, root: str) -> DataFrame:
    """The five bonds whose prices move most like each bond's."""
    universe = _stored_universe(spark, root, "co_moving_bonds", ("snapshot_date", "segment", "code", "price"))
    return price_paths.co_moving_bonds(universe, Captures(spark, root).run_dates)


def period_medians(spark: SparkSession, root: str) -> DataFrame:
    """Median price of every span of months, answered from stored summaries of each day."""
    s, path = _screen(spark, root), f"{new_run_dir(spark, 'period_medians')}/summaries"
    dates = s.captures.run_dates.select(F.col("run_date").alias("snapshot_date"))
    store.write_dated(quantiles.price_summaries(s.universe), path, dates)
    summaries = spark.read.schema("snapshot_date date, n_price bigint, sketch binary").parquet(path)
    return quantiles.span_medians(summaries, s.captures.run_dates)


def scrape_outages(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which a segment's quote feed delivered no complete run."""
    c = Captures(spark, root)
    return monitoring.scrape_outages(c.capture_log, c.run_dates)


def final_dates(spark: SparkSession, root: str) -> DataFrame:
    """Run dates that can be closed because all rows sent for their boards have landed."""
    s = _screen(spark, root)
    c = s.captures
    quotes = c.quote_capture.select("capture_id", "page_no", pad_code("f12").alias("code"), "landed_at")
    return monitoring.final_dates(quotes, c.page_log, c.capture_log, s.resolved, c.run_dates)


def clause_wordings(spark: SparkSession, root: str) -> DataFrame:
    """Clause wordings that the readers can't read, for maintainers to add."""
    return monitoring.clause_wordings(_screen(spark, root).terms_valued)


def maturity_yields(spark: SparkSession, root: str) -> DataFrame:
    """Yearly yield of each tradable bond if held to maturity."""
    s = _screen(spark, root)
    enriched = valuation.enriched_bonds(s.daily_quotes, s.terms_valued, s.serving, s.p, keep=yields.PAYMENT_COLUMNS)
    return yields.maturity_yields(screen.tradable_universe(enriched))


def _stored_universe(spark: SparkSession, root: str, job: str, columns: tuple[str, ...] = store.STORED_UNIVERSE) -> DataFrame:
    return stored(_screen(spark, root).universe.select(*columns), job)


def walk_forward_tuning(spark: SparkSession, root: str) -> DataFrame:
    """Settings of the candidate list chosen each month from past results only, and what they then earned."""
    return strategy.walk_forward_tuning(_stored_universe(spark, root, "walk_forward_tuning"), Captures(spark, root).run_dates)


def score_return_test(spark: SparkSession, root: str) -> DataFrame:
    """Whether bonds with a low score, price or premium went on to earn more."""
    universe = _stored_universe(spark, root, "score_return_test", ("snapshot_date", "code", "price", "premium", "double_low"))
    return strategy.score_return_test(universe, Captures(spark, root).run_dates)


def compact_captures(spark: SparkSession, root: str) -> DataFrame:
    """The quote captures copied without the runs that no run date needs, and the saving."""
    return compaction.compact_captures(_screen(spark, root), f"{new_run_dir(spark, 'compact_captures')}/quote_capture")


# History.

def _history(spark: SparkSession, root: str) -> DataFrame:
    s = _screen(spark, root)
    legacy = hist.import_legacy(s.captures.legacy_history)
    new = hist.new_history_rows(s.summary, s.input_check, legacy)
    return hist.history_table(legacy, new)


def history_import_legacy(spark: SparkSession, root: str) -> DataFrame:
    """The old history file imported into a new history table; returns what reads back."""
    legacy = hist.import_legacy(Captures(spark, root).legacy_history)
    path = f"{new_run_dir(spark, 'history_import_legacy')}/history"
    append_history(spark, legacy.withColumn("origin", F.lit("legacy")), path)
    return read_history(spark, path).select(*hist.HISTORY_COLUMNS)


def new_history_rows(spark: SparkSession, root: str) -> DataFrame:
    """Daily summaries not yet recorded in the history."""
    s = _screen(spark, root)
    legacy = hist.import_legacy(s.captures.legacy_history)
    return hist.new_history_rows(s.summary, s.input_check, legacy)


def history_table(spark: SparkSession, root: str) -> DataFrame:
    """The full history after a backfill: legacy rows then screened rows."""
    return _history(spark, root)


def history_listing(spark: SparkSession, root: str) -> DataFrame:
    """The history by date with archive key and total days."""
    return hist.history_listing(_history(spark, root))


def normalize_trends(spark: SparkSession, root: str) -> DataFrame:
    """Min-max scaled history trends."""
    return trends.normalize_trends(_history(spark, root))


def trend_points(spark: SparkSession, root: str) -> DataFrame:
    """Chart coordinates of the history trends at both chart sizes."""
    return trends.trend_points(trends.normalize_trends(_history(spark, root)))


def archived_trends(spark: SparkSession, root: str) -> DataFrame:
    """Each recorded day's trend over the history up to that day."""
    return trends.archived_trends(stored(_history(spark, root), "archived_trends"))


def history_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """The history written as the ten-column CSV file; returns the file read back."""
    path = f"{new_run_dir(spark, 'history_csv_export')}/history_csv"
    write_history_csv(_history(spark, root), path)
    return read_history_csv(spark, path)


def regime_history_check(spark: SparkSession, root: str) -> DataFrame:
    """Recorded regimes and signals inconsistent with the recorded figures."""
    return hist.regime_history_check(_history(spark, root))


def regime_spells(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive recorded days in the same regime and signal."""
    return hist.regime_spells(_history(spark, root))


def history_append_job(spark: SparkSession, root: str) -> DataFrame:
    """History created from the legacy file, then extended with the summaries of later run dates."""
    s = _screen(spark, root)
    path = f"{new_run_dir(spark, 'history_append_job')}/history"
    backfill.ensure_history(spark, s.captures, path)
    legacy = hist.import_legacy(s.captures.legacy_history)
    rows = hist.new_history_rows(s.summary, s.input_check, legacy).withColumn("origin", F.lit("screen"))
    append_history(spark, rows, path)
    return read_history(spark, path)


# Write jobs and streams.

def snapshot_store_write(spark: SparkSession, root: str) -> DataFrame:
    """Each run date's chosen raw quote board saved under its date, then read back."""
    s = _screen(spark, root)
    chosen = s.serving.where(F.col("feed") == "quotes").select("snapshot_date", "segment", "capture_id")
    raw = chosen.join(s.captures.quote_capture, "capture_id").select(
        "snapshot_date", "segment", "capture_id", "page_no",
        "f12", "f14", "f2", "f3", "f227", "f235", "f236", "f237", "f240",
    )
    path = f"{new_run_dir(spark, 'snapshot_store_write')}/snapshots"
    store.write_dated(raw, path, s.captures.run_dates.select(F.col("run_date").alias("snapshot_date")))
    return spark.read.parquet(path).select(*raw.columns)


def report_tables_write(spark: SparkSession, root: str) -> DataFrame:
    """The four report datasets written per run date; returns stored rows per dataset and date."""
    s = _screen(spark, root)
    out = backfill.Layout(new_run_dir(spark, "report_tables_write"))
    dates = s.captures.run_dates.select(F.col("run_date").alias("snapshot_date"))
    counts = [
        store.dated_row_counts(spark, f"{out.reports}/{name}", dates).select(F.lit(name).alias("dataset"), "snapshot_date", "rows")
        for name in backfill.write_reports(s, dates, out)
    ]
    return reduce(DataFrame.unionByName, counts)


def candidates_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """All candidates exported as one CSV per date; returns the files read back."""
    s = _screen(spark, root)
    path = f"{new_run_dir(spark, 'candidates_csv_export')}/candidates_csv"
    cands = screen.screen_candidates(s.universe, cols=store.CSV_COLUMNS)
    store.write_candidates_csv(cands, path, s.captures.run_dates.select(F.col("run_date").alias("snapshot_date")))
    return store.read_candidates_csv(spark, path).select(*store.CSV_COLUMNS)


def publish_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Dated archive of headline figures and top lists; returns the newest day read back."""
    s = _screen(spark, root)
    out = backfill.Layout(new_run_dir(spark, "publish_snapshot"))
    dates = s.captures.run_dates.select(F.col("run_date").alias("snapshot_date"))
    backfill.publish(backfill.write_reports(s, dates, out), out.archive)
    return backfill.latest_from_archive(spark, out.archive)


def daily_screen_backfill(spark: SparkSession, root: str) -> DataFrame:
    """The whole daily screen for every run date; returns the history it leaves."""
    out = new_run_dir(spark, "daily_screen_backfill")
    return backfill.daily_screen_backfill(spark, Captures(spark, root), out)


def completion_markers_stream(spark: SparkSession, root: str) -> DataFrame:
    """Complete quote runs per segment and day, tracked from the scrape log as a stream."""
    run = new_run_dir(spark, "completion_markers_stream")
    for _ in range(2):
        markers.run_completion_markers(spark, root, f"{run}/checkpoint", f"{run}/markers", "capture_log.parquet")
    return markers.read_completion_markers(spark, f"{run}/markers")


def incremental_screen_stream(spark: SparkSession, root: str) -> DataFrame:
    """Quote runs screened as they complete, from the log and quote rows read as streams."""
    run = new_run_dir(spark, "incremental_screen_stream")
    for _ in range(2):
        incremental.run_incremental(
            spark, root, root, f"{run}/out", f"{run}/checkpoint",
            quote_table="quote_capture.parquet", log_table="capture_log.parquet",
        )
    return incremental.incremental_history(spark, f"{run}/out")


def late_page_match_stream(spark: SparkSession, root: str) -> DataFrame:
    """Fetched quote pages of which nothing reached storage within an hour, from both feeds read as streams."""
    out = new_run_dir(spark, "late_page_match_stream")
    for _ in range(2):
        late_pages.run_page_match(spark, root, out, "page_log.parquet", "quote_capture.parquet")
    return late_pages.late_pages(spark, out)


def live_call_watch(spark: SparkSession, root: str) -> DataFrame:
    """One alert each time a bond becomes callable, from quotes and run log read as streams."""
    out = new_run_dir(spark, "live_call_watch")
    for _ in range(2):
        call_watch.run_call_watch(spark, root, out, "quote_capture.parquet", "capture_log.parquet")
    return call_watch.call_alerts(spark, out, Captures(spark, root).run_dates)
