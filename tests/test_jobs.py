"""Snapshot choice, write jobs and streams on small inputs built here or copied from sf0.001."""

import datetime as dt
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bondlens import jobs
from bondlens.operators import snapshots, trends
from bondlens.operators.market import exact_mean
from bondlens.sources import store
from bondlens.sources.tables import SCHEMAS, Captures

LOG = SCHEMAS["capture_log"]


def ts(day, hour=13, minute=0):
    return dt.datetime(2026, 8, day, hour, minute)


def log_row(cid, day, hour=13, status="complete", feed="quotes", segment="seg00", minute=0):
    return (cid, segment, feed, "mirror-a", ts(day, hour, minute), ts(day, hour, minute + 5), 1, 1, status)


def test_resolve_falls_back_to_newest_earlier_snapshot(spark):
    log = spark.createDataFrame(
        [
            log_row(1, 1), log_row(2, 3),
            log_row(3, 3, hour=15),                      # started after 14:00: serves the next day
            log_row(4, 5, status="partial"),              # never chosen
            log_row(5, 6), log_row(6, 6),                 # same start: the larger id wins
        ],
        LOG,
    )
    days = spark.createDataFrame([(dt.date(2026, 8, d), ts(d, 14)) for d in range(1, 8)], SCHEMAS["run_dates"])
    got = {
        (r.snapshot_date.day, r.feed): (r.capture_id, r.age_days)
        for r in snapshots.resolve_snapshots(log, days).collect()
    }
    quotes = {d: v for (d, f), v in got.items() if f == "quotes"}
    assert quotes == {1: (1, 0), 2: (1, 1), 3: (2, 0), 4: (3, 1), 5: (3, 2), 6: (6, 0), 7: (6, 1)}
    assert not [k for k in got if k[1] == "terms"]
    stale = snapshots.stale_snapshot_days(log, days).where(F.col("feed") == "terms")
    assert stale.count() == 7 and stale.where(F.col("capture_id").isNotNull()).count() == 0


def test_resolve_waits_for_a_run_before_first_day(spark):
    log = spark.createDataFrame([log_row(1, 3)], LOG)
    days = spark.createDataFrame([(dt.date(2026, 8, d), ts(d, 14)) for d in (1, 2, 3)], SCHEMAS["run_dates"])
    got = sorted(r.snapshot_date.day for r in snapshots.resolve_snapshots(log, days).collect())
    assert got == [3]


def history_rows(spark, rows):
    schema = ("snapshot_date date, price_median double, price_mean double, premium_median double, "
              "dl_median double, dl130_count bigint, dl140_count bigint, watch_count bigint, regime string, "
              "stay_out boolean, origin string")
    return spark.createDataFrame(rows, schema)


def test_rerun_with_no_rows_clears_a_date(spark, tmp_path):
    path = str(tmp_path / "candidates")
    d1, d2 = dt.date(2026, 8, 21), dt.date(2026, 8, 22)
    rows = spark.createDataFrame([(d1, 1, "a"), (d2, 1, "b"), (d2, 2, "c")], "snapshot_date date, rank int, code string")
    dates = spark.createDataFrame([(d1,), (d2,)], "snapshot_date date")
    store.write_dated(rows, path, dates)
    store.write_dated(rows.where(F.col("snapshot_date") == d1), path, dates.where(F.col("snapshot_date") == d2))
    counts = {r.snapshot_date: r.rows for r in store.dated_row_counts(spark, path, dates).collect()}
    assert counts == {d1: 1, d2: 0}
    assert sorted(tuple(r) for r in spark.read.parquet(path).select("snapshot_date", "code").collect()) == [(d1, "a")]
    assert [r.code for r in store.read_dated(spark, path).collect()] == ["a"]


def test_large_dates_are_written_by_several_tasks(spark, tmp_path):
    d = dt.date(2026, 8, 21)
    rows = spark.createDataFrame([(d, r, f"{r:06d}") for r in range(1, 11)], "snapshot_date date, rank int, code string")
    spread = store.by_date(rows, rows_per_file=3)
    assert spread.select(F.spark_partition_id()).distinct().count() > 1
    small = store.by_date(rows)
    assert small.select(F.spark_partition_id()).distinct().count() == 1
    path = str(tmp_path / "universe")
    store.write_dated(rows, path, rows.select("snapshot_date").distinct())
    assert sorted(r.rank for r in store.read_dated(spark, path).collect()) == list(range(1, 11))


def split_parquet(src, dest_dir, parts, key):
    """Copy a parquet table into several files ordered by key, so a stream sees it arrive in steps."""
    table = pq.read_table(src).sort_by(key)
    n = table.num_rows
    files = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        f = dest_dir / f"part-{i:03d}.parquet"
        files.append((f, chunk))
    return files


def test_failover_never_blends_sources(spark):
    def run(cid, day, hour, source):
        return (cid, "seg00", "quotes", source, ts(day, hour), None, 1, 1, "partial")

    log = spark.createDataFrame([
        run(1, 21, 10, "cache"), run(2, 21, 9, "mirror-b"), run(3, 21, 8, "mirror-b"),
        run(4, 21, 15, "mirror-a"),                             # too late for its own day, serves the next one
        run(5, 23, 16, "cache"), run(6, 23, 9, "unknown"),
        run(7, 24, 9, "mirror-a"),                              # landed nothing
    ], LOG)
    landed = spark.createDataFrame([(i,) for i in range(1, 7)], "capture_id bigint")
    days = spark.createDataFrame([(dt.date(2026, 8, d), ts(d, 14)) for d in range(20, 26)], SCHEMAS["run_dates"])
    got = {r.snapshot_date.day: r.capture_id for r in snapshots.failover_runs(log, landed, days).collect()}
    assert got == {21: 2, 22: 4, 23: 4, 24: 5, 25: 5}


def test_streams_read_tables_stored_as_folders(spark, tmp_path, data_dir):
    root = f"{data_dir}/sf0.001"
    for name in SCHEMAS:
        if name in ("capture_log", "quote_capture"):
            (tmp_path / f"{name}.parquet").mkdir()
            for f, chunk in split_parquet(f"{root}/{name}.parquet", tmp_path / f"{name}.parquet", 3, "capture_id"):
                pq.write_table(chunk, f)
        else:
            (tmp_path / f"{name}.parquet").symlink_to(f"{root}/{name}.parquet")
    for query in (jobs.completion_markers_stream, jobs.incremental_screen_stream):
        parts, single = query(spark, str(tmp_path)).collect(), query(spark, root).collect()
        assert len(single) > 0 and sorted(parts, key=str) == sorted(single, key=str), query.__name__


def test_candidate_csv_keeps_every_value(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    written = jobs.candidates_csv_export(spark, root)
    want = jobs.screen_candidates(spark, root).select(*[c for c in written.columns if c in jobs.screen_candidates(spark, root).columns])
    got = written.select(want.columns)
    assert want.where("name != trim(name)").count() > 0
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_empty_rerun_clears_the_candidate_csv(spark, tmp_path, data_dir):
    path = str(tmp_path / "csv")
    rows = jobs.candidates_csv_export(spark, f"{data_dir}/sf0.001")
    day = rows.agg(F.min("snapshot_date")).first()[0]
    dates = rows.select("snapshot_date").distinct()
    store.write_candidates_csv(rows, path, dates)
    store.write_candidates_csv(rows.limit(0), path, dates.where(F.col("snapshot_date") == day))
    got, want = store.read_candidates_csv(spark, path).select(rows.columns), rows.where(F.col("snapshot_date") != day)
    assert want.count() > 0 and got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_write_jobs_store_what_the_lists_return(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    lists = {"universe": jobs.market_ranking, "candidates": jobs.screen_candidates, "watch": jobs.redemption_watch,
             "summary": jobs.market_summary}
    days = [r.run_date for r in Captures(spark, root).run_dates.collect()]
    want = {(name, day): 0 for name in lists for day in days}
    for name, query in lists.items():
        want.update({(name, r.snapshot_date): r["count"] for r in query(spark, root).groupBy("snapshot_date").count().collect()})
    assert {(r.dataset, r.snapshot_date): r.rows for r in jobs.report_tables_write(spark, root).collect()} == want
    front = [sorted(map(tuple, q(spark, root).collect()), key=str) for q in (jobs.publish_snapshot, jobs.latest_snapshot)]
    assert front[0] == front[1] and len(front[0]) > 6


def test_mean_price_survives_an_absurd_price(spark):
    rows = spark.createDataFrame([("a", 1e20), ("a", 2e20), ("b", 100.1), ("b", 100.2), ("b", None)], "k string, price double")
    got = dict(rows.groupBy("k").agg(exact_mean("price")).collect())
    assert got == {"a": 1.5e20, "b": 100.15}


def test_snapshot_store_holds_the_raw_board(spark, tmp_path, data_dir):
    root, path = f"{data_dir}/odd", str(tmp_path / "boards")
    boards = jobs.snapshot_store_write(spark, root)
    keys = boards.select("snapshot_date", "segment", "capture_id").distinct()
    want = keys.join(Captures(spark, root).quote_capture, "capture_id").select(boards.columns)
    assert want.count() > 0 and boards.exceptAll(want).count() == 0 and want.exceptAll(boards).count() == 0
    served = jobs.resolve_snapshots(spark, root).where("feed = 'quotes'").select(keys.columns)
    assert keys.exceptAll(served).count() == 0

    dates = keys.select("snapshot_date").distinct()
    day = dates.agg(F.min("snapshot_date")).first()[0]
    store.write_dated(boards, path, dates)
    store.write_dated(boards.limit(0), path, dates.where(F.col("snapshot_date") == day))
    left, want = store.read_dated(spark, path).select(boards.columns), boards.where(F.col("snapshot_date") != day)
    assert left.exceptAll(want).count() == 0 and want.exceptAll(left).count() == 0


def test_trend_points_worked_out_by_hand(spark):
    # Made-up history: the middle median is missing, and the call count never moves.
    days = [dt.date(2026, 8, d) for d in (3, 4, 7)]
    rows = [(days[0], 100.0, 150.0, 7), (days[1], None, 130.0, 7), (days[2], 110.0, 145.0, 7)]
    history_ = spark.createDataFrame(rows, "snapshot_date date, price_median double, dl_median double, dl130_count bigint")
    points = trends.trend_points(trends.normalize_trends(history_))
    got = {(r.width, r.metric, r.snapshot_date.day): (r.height, r.x, r.y, r.point) for r in points.collect()}
    assert got == {
        (300, "price_median", 3): (60, 8.0, 52.0, "8.0,52.0"), (300, "price_median", 7): (60, 292.0, 8.0, "292.0,8.0"),
        (620, "price_median", 3): (160, 8.0, 152.0, "8.0,152.0"), (620, "price_median", 7): (160, 612.0, 8.0, "612.0,8.0"),
        (300, "dl_median", 3): (60, 8.0, 8.0, "8.0,8.0"), (300, "dl_median", 4): (60, 150.0, 52.0, "150.0,52.0"),
        (300, "dl_median", 7): (60, 292.0, 19.0, "292.0,19.0"),
        (620, "dl_median", 3): (160, 8.0, 8.0, "8.0,8.0"), (620, "dl_median", 4): (160, 310.0, 152.0, "310.0,152.0"),
        (620, "dl_median", 7): (160, 612.0, 44.0, "612.0,44.0"),
        **{(300, "dl130_count", d): (60, x, 52.0, f"{x},52.0") for d, x in ((3, 8.0), (4, 150.0), (7, 292.0))},
        **{(620, "dl130_count", d): (160, x, 152.0, f"{x},152.0") for d, x in ((3, 8.0), (4, 310.0), (7, 612.0))},
    }
    assert trends.normalize_trends(history_.limit(1)).count() == 0
