"""Checks on the scrapes themselves: landing delays, page audits and clause coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bondlens.functions.parsing import seconds_between
from bondlens.plans.sizing import broadcast_if_small


def landing_latency(quote_capture: DataFrame, capture_log: DataFrame, late_after_s: int = 86400) -> DataFrame:
    """Per quote run: rows, pages, the largest landing delay and rows landing a day late."""
    delay = seconds_between(F.col("captured_at"), F.col("landed_at"))
    per_run = quote_capture.groupBy("capture_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("page_no").alias("pages"),
        F.max(delay).alias("max_delay_s"),
        F.count_if(F.timestamp_diff("MICROSECOND", F.col("captured_at"), F.col("landed_at"))
                   > F.lit(late_after_s * 1_000_000)).alias("late_rows"),
    )
    logged = capture_log.select("capture_id", F.lit(True).alias("logged"))
    return per_run.join(logged, "capture_id", "left").select(
        "capture_id", "rows", "pages", F.col("max_delay_s").cast("bigint").alias("max_delay_s"),
        "late_rows", F.coalesce("logged", F.lit(False)).alias("logged"),
    )


def capture_audit(quotes: DataFrame, capture_log: DataFrame) -> DataFrame:
    """Every quote run's landed pages checked against its log row.

    Rows are first counted per (run, page, code), which combines map-side, so
    even a run holding a large share of all rows reaches the final
    aggregate as distinct pairs only.
    """
    pairs = quotes.groupBy("capture_id", "page_no", "code").agg(F.count(F.lit(1)).alias("n"))
    per_run = pairs.groupBy("capture_id").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("pairs"),
        F.count_distinct("page_no").alias("pages_seen"),
    )
    ids = (
        capture_log.where(F.col("feed") == "quotes").select("capture_id")
        .unionByName(per_run.select("capture_id"))
        .distinct()
    )
    log = capture_log.select("capture_id", "segment", "status", "pages_landed", F.lit(True).alias("has_log"))
    audit = ids.join(per_run, "capture_id", "left").join(log, "capture_id", "left")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    pages_seen = F.coalesce(F.col("pages_seen"), F.lit(0)).cast("bigint")
    verdict = (
        F.when(F.col("has_log").isNull(), F.lit("unlogged"))
        .when(~F.coalesce(F.col("status") == "complete", F.lit(False)), F.lit("incomplete"))
        .when(pages_seen != F.col("pages_landed"), F.lit("mismatch"))
        .otherwise(F.lit("ok"))
    )
    return audit.select(
        "capture_id", "segment", "status", "pages_landed", pages_seen.alias("pages_seen"),
        rows.alias("rows"), (rows - F.coalesce(F.col("pairs"), F.lit(0))).cast("bigint").alias("repeated_rows"),
        verdict.alias("verdict"),
    )


def quarantine(quote_capture: DataFrame, audit: DataFrame) -> DataFrame:
    """Raw quote rows of runs whose audit verdict is not 'ok', tagged with the verdict.

    The audit holds one row per scrape run, so the untrusted runs are
    broadcast when their count allows and the raw rows are filtered where
    they are scanned, without a shuffle.
    """
    bad = audit.where(F.col("verdict") != "ok").select("capture_id", "verdict")
    return quote_capture.join(broadcast_if_small(bad), "capture_id").select(*quote_capture.columns, "verdict")


def clause_parse_coverage(terms_valued: DataFrame) -> DataFrame:
    """Per terms run, how many rows yield a price, coupons, a start date, and all three."""
    has_price = F.col("redeem_price").isNotNull()
    has_coupons = F.size("coupons") > 0
    has_start = F.col("start_ts").isNotNull()
    return terms_valued.groupBy("capture_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(has_price).alias("with_price"),
        F.count_if(has_coupons).alias("with_coupons"),
        F.count_if(has_start).alias("with_start"),
        F.count_if(has_price & has_coupons & has_start).alias("clause_ready"),
        F.count_if(F.col("coupon_text").isNull()).alias("null_coupon_text"),
        F.count_if(F.col("redeem_text").isNull()).alias("null_redeem_text"),
    )


def scrape_outages(capture_log: DataFrame, run_dates: DataFrame) -> DataFrame:
    """Weekdays in a row on which none of a segment's complete quote runs started, with the failed tries.

    A segment counts from its first complete run on. Its runs are reduced to
    one row, and the outages are the gaps between the weekdays that had one.
    """
    weekdays = run_dates.where(F.weekday("run_date") < 5).select(F.array_sort(F.collect_set("run_date"))).scalar()
    day, complete = F.to_date("started_at"), F.coalesce(F.col("status") == "complete", F.lit(False))
    segments = capture_log.where(F.col("feed") == "quotes").groupBy("segment").agg(
        F.collect_set(F.when(complete, day)).alias("good"), F.collect_list(F.when(~complete, day)).alias("failed")
    ).where(F.size("good") > 0).withColumn("weekdays", weekdays)

    # Places of the good weekdays, from the last one up to the first complete run to one after the end.
    before = F.size(F.filter("weekdays", lambda d: d <= F.array_min("good")))
    good = F.transform(F.array_intersect("weekdays", "good"), lambda d: F.array_position("weekdays", d).cast("int"))
    edges = F.array_sort(F.array_distinct(F.concat(good, F.array(before, F.size("weekdays") + 1))))
    gaps = segments.withColumn("edges", edges).select(
        "segment", "failed", "weekdays",
        F.explode(F.transform(F.sequence(F.lit(1), F.size("edges") - 1), lambda k: F.struct(
            (F.get("edges", k - 1) + 1).alias("first"), (F.get("edges", k) - 1).alias("last")))).alias("gap"),
    ).where("gap.first <= gap.last")
    out = gaps.select(
        "*", F.element_at("weekdays", F.col("gap.first")).alias("first_day"), F.element_at("weekdays", F.col("gap.last")).alias("last_day")
    )
    return out.select(
        "segment", "first_day", "last_day", (F.col("gap.last") - F.col("gap.first") + 1).cast("long").alias("weekdays"),
        F.size(F.filter("failed", lambda d: d.between(F.col("first_day"), F.col("last_day")))).cast("long").alias("failed_runs"),
        (F.col("gap.last") == F.size("weekdays")).alias("is_open"),
    )


def final_dates(quotes: DataFrame, page_log: DataFrame, capture_log: DataFrame, resolved: DataFrame,
                run_dates: DataFrame) -> DataFrame:
    """Which run dates can be closed because every quote row sent for their boards has landed.

    quotes: capture_id, page_no, code and landed_at of every landed row. They are
    reduced to codes, pages and runs in turn, each combined in the tasks first.
    """
    page = ("capture_id", "page_no")
    codes = quotes.where(F.col("code").isNotNull()).groupBy(*page, "code").agg(F.min("landed_at").alias("landed_at"))
    landed = codes.groupBy(*page).agg(F.count(F.lit(1)).alias("landed"), F.max("landed_at").alias("last_landed"))
    sent = page_log.groupBy(*page).agg(F.max("rows_sent").alias("sent"))
    short = F.greatest(F.col("sent") - F.coalesce("landed", F.lit(0)), F.lit(0))
    pages = landed.join(sent, [*page], "full").join(capture_log.select("capture_id", "pages_expected"), "capture_id")
    logged_expected = F.col("sent").isNotNull() & F.col("page_no").between(F.lit(1), F.col("pages_expected"))
    runs = pages.groupBy("capture_id", "pages_expected").agg(
        F.count_if(logged_expected).alias("pages_logged"), F.coalesce(F.sum(short), F.lit(0)).alias("missing"),
        F.max("last_landed").alias("last_landed"),
    )
    proven = F.coalesce((F.col("pages_logged") == F.col("pages_expected")) & (F.col("missing") == 0), F.lit(False))
    per_date = resolved.where(F.col("feed") == "quotes").join(runs, "capture_id", "left").groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("boards"), F.count_if(proven).alias("proven_boards"),
        F.coalesce(F.sum("missing"), F.lit(0)).alias("missing_rows"), F.max("last_landed").alias("last_landed"),
    )
    days = run_dates.select(F.col("run_date").alias("snapshot_date")).join(per_date, "snapshot_date", "left")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("boards", "proven_boards", "missing_rows")]
    is_final = (F.col("boards") > 0) & (F.col("boards") == F.col("proven_boards"))
    return days.select("snapshot_date", *counts, "last_landed").select(
        "snapshot_date", "boards", "proven_boards", "missing_rows", is_final.alias("is_final"), F.when(is_final, F.col("last_landed")).alias("final_at")
    )


def clause_wordings(terms_valued: DataFrame) -> DataFrame:
    """Coupon and redemption wordings that the clause readers can't read, alike up to figures and spacing."""
    unread = F.array(
        F.struct(F.lit("coupon").alias("clause"), F.when(F.size("coupons") == 0, F.col("coupon_text")).alias("text")),
        F.struct(F.lit("redemption").alias("clause"), F.when(F.col("redeem_price").isNull(), F.col("redeem_text")).alias("text")),
    )
    rows = terms_valued.select("segment", "code", "captured_at", F.inline(unread)).where("text is not null")
    bare = F.regexp_replace("text", r"[\s\x{85}\p{Z}]+", "")
    rows = rows.withColumn("wording", F.regexp_replace(bare, "[0-9.０-９．]+", "#"))
    return rows.groupBy("clause", "wording").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(F.struct("segment", "code")).alias("bonds"),
        F.to_date(F.max("captured_at")).alias("last_seen"),
    )
