"""Spans of months, price breaks and the streams that arrive in parts, against plain versions on small inputs."""

import datetime as dt
import math
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bondlens import jobs
from bondlens.operators import quantiles, screen, skyline, trends, valuation, yields
from bondlens.plans import sizing
from bondlens.plans.daily import DailyScreen
from bondlens.sources import store
from bondlens.sources.tables import Captures
from bondlens.sources.workspace import new_run_dir
from bondlens.streaming import call_watch, late_pages


def test_medians_of_any_span_stay_within_one_percent(spark, tmp_path):
    chance = random.Random(1)
    days = [dt.date(2026, m, d) for m in (1, 2, 4, 5) for d in (1, 15, 28)]  # no prices in March and from the 28th of May
    rows = [(day, round(chance.gauss(120 + day.month, 15), 3)) for day in days[:-1] for _ in range(chance.choice((1, 3000, 9000)))]
    universe = spark.createDataFrame([*rows, (days[0], None)], "snapshot_date date, price double")
    calendar = spark.createDataFrame([(d,) for d in [*days, dt.date(2026, 3, 3), dt.date(2026, 6, 1)]], "run_date date")
    path = str(tmp_path / "summaries")
    for part in (F.col("snapshot_date") < days[5], F.col("snapshot_date") >= days[5]):  # the second run only adds its own days
        new = universe.where(part)
        store.write_dated(quantiles.price_summaries(new), path, new.select("snapshot_date").distinct())
    summaries = spark.read.schema("snapshot_date date, n_price bigint, sketch binary").parquet(path)
    got = {(r.from_month.month, r.to_month.month): r for r in quantiles.span_medians(summaries, calendar).collect()}
    assert set(got) == {(a, b) for a in range(1, 7) for b in range(a, 7)} - {(3, 3), (6, 6)}
    for (first, last), row in got.items():
        prices = np.sort([p for day, p in rows if first <= day.month <= last])
        n = len(prices)
        assert row.n_price == n
        low, high = max(1, math.floor(0.49 * n)), min(n, math.ceil(0.51 * n))
        assert row.price_median_approx in prices[low - 1 : high]


def plain_cuts(values, cost):
    """The best of all ways to cut a short series."""
    best = None
    for mask in range(2 ** (len(values) - 1)):
        cuts = [k + 1 for k in range(len(values) - 1) if mask >> k & 1]
        edges = [0, *cuts, len(values)]
        total = cost * len(cuts) + sum(np.var(values[a:b]) * (b - a) for a, b in zip(edges, edges[1:]))
        key = (round(total, 9), len(cuts), cuts)
        best = min(best, key) if best else key
    return best[2]


def test_unbeaten_rows_keep_their_equals():
    chance = np.random.default_rng(3)
    costs = chance.integers(0, 6, (200, 3)).astype(float)
    want = [i for i, a in enumerate(costs) if not any((b <= a).all() and (b < a).any() for b in costs)]
    assert sorted(skyline.unbeaten(costs).tolist()) == want
    assert len(skyline.unbeaten(costs[:0])) == 0


def test_boards_are_thinned_out_before_the_rows_of_a_date_meet(spark):
    rows = [(dt.date(2026, 8, 3), f"seg0{k % 3}", f"{k:06d}", float(k % 7), float(k % 5), float(k % 4)) for k in range(60)]
    schema = "snapshot_date date, segment string, code string, price double, premium double, years_left double"
    got = skyline.undominated_bonds(spark.createDataFrame(rows, schema))
    want = [a for a in rows if not any(b[3] <= a[3] and b[4] <= a[4] and b[5] >= a[5] and b[3:] != a[3:] for b in rows)]
    assert sorted(map(tuple, got.collect())) == sorted(want)
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("FlatMapGroupsInPandas [snapshot_date") == 2


@pytest.mark.parametrize("name", ["late_page_match_stream", "live_call_watch"])
def test_streams_that_arrive_in_parts_end_alike(spark, tmp_path, data_dir, name):
    """Rows arrive out of order over three runs, and each run starts from where the last one stopped."""
    root, out = f"{data_dir}/sf0.001", str(tmp_path / "out")
    tables = {"late_page_match_stream": ("page_log", "quote_capture"), "live_call_watch": ("capture_log", "quote_capture")}[name]
    for table in tables:
        (tmp_path / table).mkdir()
    for k in (2, 0, 1):
        for table in tables:
            rows = pq.read_table(f"{root}/{table}.parquet")
            pq.write_table(rows.take(list(range(k, len(rows), 3))), tmp_path / table / f"{k}.parquet")
        if name == "live_call_watch":
            call_watch.run_call_watch(spark, str(tmp_path), out)
            got = call_watch.call_alerts(spark, out, Captures(spark, root).run_dates)
        else:
            late_pages.run_page_match(spark, str(tmp_path), out)
            got = late_pages.late_pages(spark, out)
    want = getattr(jobs, name)(spark, root)
    assert want.count() > 0 and sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_yields_bring_the_payments_back_to_the_price(spark, data_dir):
    """Each yield is put back into the sum it solves, and the sign follows the anchor."""
    s = DailyScreen.from_folder(spark, f"{data_dir}/odd")
    enriched = valuation.enriched_bonds(s.daily_quotes, s.terms_valued, s.serving, s.p, keep=yields.PAYMENT_COLUMNS)
    rows = screen.tradable_universe(enriched).where("anchor_source = 'clause'")
    got = jobs.maturity_yields(spark, f"{data_dir}/odd")
    assert got.count() == rows.count() > 0
    paid = rows.select("snapshot_date", "segment", "code", "price", "anchor", "coupons", "start_ts", "as_of", "redeem_price", "expire_ts").distinct()
    checked = 0
    for r in got.distinct().join(paid, ["snapshot_date", "segment", "code", "price", "anchor"]).sample(0.2, 1).collect():
        if r.expire_ts is None or r.years_left <= 0:
            assert r.maturity_yield is None
            continue
        coming = [(r.start_ts.replace(year=r.start_ts.year + c.year - 1), c.rate * 100) for c in r.coupons if c.year < len(r.coupons)]
        due = [(d, amount) for d, amount in coming if d > r.as_of] + [(r.expire_ts, r.redeem_price)]
        worth = sum(amount / (1 + r.maturity_yield) ** ((d - r.as_of).days / 365.25) for d, amount in due)
        assert worth == pytest.approx(r.price, rel=1e-9) and (r.maturity_yield < 0) == (r.price > r.anchor)
        checked += 1
    assert checked > 50


def test_yields_where_none_or_a_simple_one_fits():
    price, waits, amounts = np.array([100.0, 100.0, 5.0, 100.0]), np.array([1.0, 2.0, 0.0, 1.0, 1.0]), np.array([110.0, 121.0, 10.0, 100.0, 0.0])
    found = yields.solve_yields(price, waits, amounts, np.array([0, 1, 2, 4]))
    assert found[:2] == pytest.approx([0.1, 0.1]) and np.isnan(found[2:]).all()


def test_last_bonds_without_payments_have_no_yield():
    found = yields.solve_yields(np.array([100.0, 100.0, 100.0]), np.array([1.0]), np.array([110.0]), np.array([0, 1, 1]))
    assert found[0] == pytest.approx(0.1) and np.isnan(found[1:]).all()


def test_archived_series_are_made_by_several_tasks(spark):
    days = spark.range(40).selectExpr(
        "date_add(date'2024-01-01', int(id)) snapshot_date", "double(id % 7) price_median", "double(id) dl_median", "id dl130_count"
    )
    got = trends.archived_trends(days)
    assert got.count() == 3 * (40 * 41 // 2 - 1)
    assert got.select(F.spark_partition_id()).distinct().count() > 1


def test_ranks_of_all_lists_are_made_where_a_date_lies(spark, data_dir):
    universe = DailyScreen.from_folder(spark, f"{data_dir}/sf0.001").universe.select(*store.STORED_UNIVERSE)
    ranked = screen.all_ranks(store.by_date(universe), cols=store.STORED_COLUMNS)
    ranked.write.parquet(path := f"{new_run_dir(spark, 'test')}/ranked")
    ranked = spark.read.parquet(path)
    for rank, whole in (("rank", screen.market_ranking), ("candidate_rank", screen.screen_candidates), ("watch_rank", screen.redemption_watch)):
        got = ranked.where(F.col(rank).isNotNull()).withColumn("rank", F.col(rank)).select(*store.STORED_COLUMNS)
        want = whole(universe, cols=store.STORED_COLUMNS)
        assert got.count() > 0 and got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_only_the_rows_of_the_chosen_dates_count_for_tasks(spark, data_dir, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 1)
    daily = DailyScreen.from_folder(spark, f"{data_dir}/sf0.001")
    newest = daily.captures.run_dates.agg(F.max("run_date").alias("snapshot_date"))
    one = daily.restricted_to(newest)
    assert one.tasks == max(one.daily_quotes.count(), int(spark.conf.get("spark.sql.shuffle.partitions"))) < daily.tasks
