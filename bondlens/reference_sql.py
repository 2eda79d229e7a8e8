"""DuckDB statements that state independently what the queries return.

Each statement runs over the raw capture tables registered as views under
their table names (quote_capture, terms_capture, capture_log, run_dates,
legacy_history). They are written for clarity, not speed: the serving run
of a date is found by a brute-force range join and terms are joined per
day, unlike the Spark plans. The tests compare each query with its statement.
"""

from __future__ import annotations

# Expression builders. White space is ASCII white space or any Unicode separator.
_WS = r"[\s\p{Z}]"
_PLAIN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
_UNSIGNED = r"([0-9]+(\.[0-9]*)?|\.[0-9]+)"
_NUMERALS = "一二三四五六七八九"


def _strip(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"


def _fold(c: str) -> str:
    return f"translate({c}, '０１２３４５６７８９．', '0123456789.')"


def _num(c: str) -> str:
    t = _fold(_strip(c))
    return f"(CASE WHEN regexp_full_match({t}, '{_PLAIN}') THEN TRY_CAST({t} AS DOUBLE) END)"


def _pad(c: str) -> str:
    s = _strip(f"CAST({c} AS VARCHAR)")
    return f"(CASE WHEN length({s}) < 6 THEN lpad({s}, 6, '0') ELSE {s} END)"


def _ts(c: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') "
        f"WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({c}, '%Y-%m-%d') "
        f"WHEN regexp_full_match({c}, '[0-9]{{8}}') THEN try_strptime({c}, '%Y%m%d') END)"
    )


def _first_number(text: str, pattern: str) -> str:
    m = f"regexp_extract({text}, '{pattern}', 1)"
    return f"(CASE WHEN regexp_full_match({m}, '{_UNSIGNED}') THEN TRY_CAST({m} AS DOUBLE) END)"


_R1 = f"到期赎回价为?{_WS}*([0-9.]+){_WS}*元"
_R2 = f"面值的{_WS}*([0-9.]+){_WS}*%"
_R3 = f"第([{_NUMERALS}])年{_WS}*([0-9.]+){_WS}*%"

_RATINGS = ("C", "CC", "CCC", "B-", "B", "B+", "BB-", "BB", "BB+", "BBB-", "BBB", "BBB+",
            "A-", "A", "A+", "AA-", "AA", "AA+", "AAA")
_RATING_CASE = "CASE " + " ".join(
    f"WHEN {_strip('rating')} = '{r}' THEN {i + 1}" for i, r in enumerate(_RATINGS)
) + " END"

_LABELS = {
    "low": "估值偏低/舒适区 —— 可积极建仓",
    "neutral": "中性区间 —— 正常轮动",
    "elevated": "估值偏高 —— 谨慎、控仓位",
    "high": "估值高位 —— 双低已失效，空仓观望",
}


def _regime(m: str) -> str:
    return (f"(CASE WHEN {m} < 110 THEN 'low' WHEN {m} < 125 THEN 'neutral' "
            f"WHEN {m} < 135 THEN 'elevated' ELSE 'high' END)")


def _label(r: str) -> str:
    return "(CASE " + " ".join(f"WHEN {r} = '{k}' THEN '{v}'" for k, v in _LABELS.items()) + " END)"


def _round2(c: str) -> str:
    return f"(round_even({c} * 100, 0) / 100)"


# Shared building blocks, as common table expressions.
_BASE = f"""
qr AS (
  SELECT q.capture_id, q.page_no, q.captured_at, l.segment,
         {_pad('q.f12')} AS code, q.f14 AS name,
         {_num('q.f2')} AS price, {_num('q.f3')} AS pchange, {_num('q.f227')} AS bond_value,
         {_num('q.f235')} AS stock_price, {_num('q.f236')} AS convert_value, {_num('q.f237')} AS premium,
         {_num('q.f240')} AS redeem_trig
  FROM quote_capture q LEFT JOIN capture_log l ON l.capture_id = q.capture_id
),
unit AS (
  SELECT capture_id, median({_num('ACTUAL_ISSUE_SCALE')}) AS raw_median,
         count({_num('ACTUAL_ISSUE_SCALE')}) AS sized_rows
  FROM terms_capture GROUP BY capture_id
),
tr AS (
  SELECT t.capture_id, t.captured_at, l.segment, {_pad('t.SECURITY_CODE')} AS code,
         t.SECURITY_NAME_ABBR AS short_name, t.RATING AS rating, t.BOND_EXPIRE AS term,
         {_num('t.ACTUAL_ISSUE_SCALE')} / (CASE WHEN u.raw_median > 1000 THEN 100000000.0
              WHEN u.raw_median < 5 THEN 10000.0 ELSE 1.0 END) AS issue_size,
         {_ts('t.BOND_START_DATE')} AS start_ts, {_ts('t.EXPIRE_DATE')} AS expire_ts,
         t.DELIST_DATE IS NULL AS is_listed,
         t.INTEREST_RATE_EXPLAIN AS coupon_text, t.REDEEM_CLAUSE AS redeem_text
  FROM terms_capture t LEFT JOIN capture_log l ON l.capture_id = t.capture_id
  LEFT JOIN unit u ON u.capture_id = t.capture_id
),
tx AS (
  SELECT *, regexp_extract_all({_fold('coupon_text')}, '{_R3}', 1) AS ks,
            regexp_extract_all({_fold('coupon_text')}, '{_R3}', 2) AS vs
  FROM tr
),
tv AS (
  SELECT capture_id, captured_at, segment, code, short_name, rating, term, issue_size, start_ts, expire_ts,
         is_listed, coupon_text, redeem_text,
         coalesce({_first_number(_fold('coupon_text'), _R1)}, {_first_number(_fold('redeem_text'), _R1)},
                  {_first_number(_fold('redeem_text'), _R2)}) AS redeem_price,
         coalesce(list_sort(list_filter(
             list_transform(generate_series(1, len(ks)), lambda i: {{'year': CAST(instr('{_NUMERALS}', ks[i]) AS INTEGER),
                 'rate': CASE WHEN regexp_full_match(vs[i], '{_UNSIGNED}') THEN TRY_CAST(vs[i] AS DOUBLE) / 100 END}}),
             lambda e: e.rate IS NOT NULL)), []) AS coupons,
         {_RATING_CASE} AS rating_rank
  FROM tx
),
segs AS (SELECT DISTINCT segment FROM capture_log),
grid AS (
  SELECT r.run_date AS snapshot_date, s.segment, f.feed, CAST(r.run_date AS TIMESTAMP) + INTERVAL 14 HOUR AS as_of
  FROM run_dates r CROSS JOIN segs s CROSS JOIN (VALUES ('quotes'), ('terms')) f(feed)
),
picked AS (
  SELECT g.snapshot_date, g.segment, g.feed, g.as_of,
         arg_max(c.capture_id, (c.started_at, c.capture_id)) AS capture_id,
         max(c.started_at) AS started_at
  FROM grid g JOIN capture_log c
    ON c.segment = g.segment AND c.feed = g.feed AND c.status = 'complete' AND c.started_at <= g.as_of
  GROUP BY ALL
),
res AS (
  SELECT snapshot_date, segment, feed, capture_id, CAST(started_at AS DATE) AS source_date,
         CAST(date_diff('day', CAST(started_at AS DATE), snapshot_date) AS INTEGER) AS age_days, as_of
  FROM picked
),
dq AS (
  SELECT r.snapshot_date, r.segment, r.source_date, r.as_of, q.capture_id, q.page_no, q.code, q.name, q.price,
         q.pchange, q.bond_value, q.stock_price, q.convert_value, q.premium, q.redeem_trig
  FROM res r JOIN qr q ON q.capture_id = r.capture_id WHERE r.feed = 'quotes'
),
dt AS (
  SELECT r.snapshot_date, r.segment, r.as_of, t.*  EXCLUDE (segment)
  FROM res r JOIN tv t ON t.capture_id = r.capture_id WHERE r.feed = 'terms'
),
dtv AS (
  SELECT *,
    CASE WHEN len(coupons) > 0 AND start_ts IS NOT NULL THEN coalesce(list_sum(list_transform(
        list_filter(coupons, lambda e: e.year < len(coupons) AND start_ts + to_years(e.year - 1) > as_of),
        lambda e: e.rate * 100)), 0.0) END AS remaining,
    floor((epoch(expire_ts) - epoch(as_of)) / 86400) / 365.25 AS years_left
  FROM dt
),
enr AS (
  SELECT q.snapshot_date, q.segment, q.code, q.name, q.price, q.pchange, q.price + q.premium AS double_low,
         q.premium, q.convert_value, q.stock_price, q.bond_value, t.rating, t.rating_rank, t.issue_size,
         t.years_left,
         CASE WHEN t.redeem_price IS NOT NULL AND len(t.coupons) > 0 AND t.start_ts IS NOT NULL
              THEN t.redeem_price + t.remaining ELSE q.bond_value END AS anchor,
         CASE WHEN t.redeem_price IS NOT NULL AND len(t.coupons) > 0 AND t.start_ts IS NOT NULL THEN 'clause'
              WHEN q.bond_value IS NOT NULL THEN 'bond_value' END AS anchor_source,
         t.expire_ts, t.is_listed
  FROM dq q LEFT JOIN dtv t ON t.snapshot_date = q.snapshot_date AND t.segment = q.segment AND t.code = q.code
),
enr2 AS (
  SELECT * EXCLUDE (anchor_source, expire_ts, is_listed), anchor * 1.05 AS buy_ceiling,
         coalesce(price > anchor * 1.05, false) AS is_overpriced, anchor_source, expire_ts, is_listed
  FROM enr
),
univ AS (SELECT * FROM enr2 WHERE price IS NOT NULL AND price > 0 AND is_listed),
cands AS (
  SELECT * FROM univ
  WHERE coalesce(rating_rank >= 16, false) AND coalesce(issue_size, 0) BETWEEN 2 AND 30
    AND price <= 130 AND coalesce(premium, 0) >= 0
),
cands_ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY snapshot_date ORDER BY double_low ASC NULLS LAST, code) AS INTEGER) AS rank
  FROM cands
),
watch_ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY snapshot_date ORDER BY price DESC, code) AS INTEGER) AS rank
  FROM univ WHERE price >= 130
),
stats AS (
  SELECT r.run_date AS snapshot_date,
         CAST(count(u.snapshot_date) AS BIGINT) AS tradable_count,
         median(u.price) AS price_median, CAST(avg(CAST(u.price AS DECIMAL(28, 10))) AS DOUBLE) AS price_mean,
         median(u.premium) AS premium_median, median(u.double_low) AS dl_median,
         CAST(count(*) FILTER (WHERE u.price < 115) AS BIGINT) AS cheap_count,
         CAST(count(*) FILTER (WHERE u.price >= 130) AS BIGINT) AS watch_count,
         CAST(count(*) FILTER (WHERE u.double_low < 130) AS BIGINT) AS dl130_count,
         CAST(count(*) FILTER (WHERE u.double_low < 140) AS BIGINT) AS dl140_count
  FROM run_dates r LEFT JOIN univ u ON u.snapshot_date = r.run_date
  GROUP BY r.run_date
),
summary AS (
  SELECT snapshot_date, tradable_count, {_round2('price_median')} AS price_median,
         {_round2('price_mean')} AS price_mean, cheap_count, watch_count,
         {_round2('premium_median')} AS premium_median, {_round2('dl_median')} AS dl_median,
         dl130_count, dl140_count, {_regime('price_median')} AS regime, dl130_count < 15 AS stay_out
  FROM stats
),
qcount AS (SELECT capture_id, count(*) AS n FROM quote_capture GROUP BY capture_id),
tcount AS (SELECT capture_id, count(*) AS n FROM terms_capture GROUP BY capture_id),
checks AS (
  SELECT r.run_date AS snapshot_date,
         CAST(coalesce(sum(qc.n) FILTER (WHERE s.feed = 'quotes'), 0) AS BIGINT) AS quote_rows,
         CAST(coalesce(sum(tc.n) FILTER (WHERE s.feed = 'terms'), 0) AS BIGINT) AS terms_rows,
         min(s.source_date) FILTER (WHERE s.feed = 'quotes') AS quote_source_date,
         min(s.source_date) FILTER (WHERE s.feed = 'terms') AS terms_source_date
  FROM run_dates r LEFT JOIN res s ON s.snapshot_date = r.run_date
  LEFT JOIN qcount qc ON qc.capture_id = s.capture_id AND s.feed = 'quotes'
  LEFT JOIN tcount tc ON tc.capture_id = s.capture_id AND s.feed = 'terms'
  GROUP BY r.run_date
),
legacy_ordered AS (
  SELECT *, row_number() OVER () AS file_row FROM legacy_history
),
legacy AS (
  SELECT snapshot_date, price_median, price_mean, premium_median, dl_median, dl130_count, dl140_count,
         watch_count, regime, stay_out
  FROM (
    SELECT CASE WHEN regexp_full_match(date, '[0-9]{{8}}') THEN CAST(try_strptime(date, '%Y%m%d') AS DATE) END AS snapshot_date,
           price_median, price_mean, premium_median, dl_median, dl130_count, dl140_count,
           redeem_watch AS watch_count,
           (CASE {' '.join(f"WHEN {_strip('verdict')} = '{v}' THEN '{k}'" for k, v in _LABELS.items())} END) AS regime,
           CASE WHEN empty_signal = '触发' THEN true WHEN empty_signal = '未触发' THEN false END AS stay_out,
           file_row
    FROM legacy_ordered
  ) WHERE snapshot_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY snapshot_date ORDER BY file_row) = 1
),
new_rows AS (
  SELECT s.snapshot_date, s.price_median, s.price_mean, s.premium_median, s.dl_median, s.dl130_count,
         s.dl140_count, s.watch_count, s.regime, s.stay_out
  FROM summary s JOIN checks c ON c.snapshot_date = s.snapshot_date
  WHERE c.quote_rows > 0 AND c.terms_rows > 0
    AND s.snapshot_date NOT IN (SELECT snapshot_date FROM legacy)
),
hist AS (
  SELECT *, 'legacy' AS origin FROM legacy UNION ALL SELECT *, 'screen' AS origin FROM new_rows
),
trend_long AS (
  SELECT snapshot_date, 'price_median' AS metric, CAST(price_median AS DOUBLE) AS value FROM hist WHERE price_median IS NOT NULL
  UNION ALL SELECT snapshot_date, 'dl_median', CAST(dl_median AS DOUBLE) FROM hist WHERE dl_median IS NOT NULL
  UNION ALL SELECT snapshot_date, 'dl130_count', CAST(dl130_count AS DOUBLE) FROM hist WHERE dl130_count IS NOT NULL
),
trends AS (
  SELECT metric, snapshot_date,
         CAST(row_number() OVER (PARTITION BY metric ORDER BY snapshot_date) - 1 AS INTEGER) AS i,
         CAST(count(*) OVER (PARTITION BY metric) AS INTEGER) AS n, value,
         CASE WHEN max(value) OVER (PARTITION BY metric) = min(value) OVER (PARTITION BY metric) THEN 0.0
              ELSE (value - min(value) OVER (PARTITION BY metric))
                   / (max(value) OVER (PARTITION BY metric) - min(value) OVER (PARTITION BY metric)) END AS scaled
  FROM trend_long
)
"""


def _with(body: str) -> str:
    return "WITH " + _BASE.strip() + "\n" + body.strip()


_LIST = ("snapshot_date, rank, segment, code, name, price, double_low, premium, rating, rating_rank, "
         "issue_size, years_left, anchor, buy_ceiling, is_overpriced")
_UNIV = "snapshot_date, segment, code, price, premium, double_low, rating_rank, issue_size"

QUOTE_ROWS_SQL = _with("SELECT * FROM qr")
TERMS_ROWS_SQL = _with("SELECT * FROM tr")
ISSUE_SIZE_UNIT_SQL = _with("""
SELECT capture_id, raw_median,
       CASE WHEN raw_median > 1000 THEN 100000000.0 WHEN raw_median < 5 THEN 10000.0 ELSE 1.0 END AS divisor,
       sized_rows
FROM unit""")
RESOLVE_SNAPSHOTS_SQL = _with("SELECT * FROM res")
DAILY_QUOTES_SQL = _with("SELECT * FROM dq")
DAILY_TERMS_SQL = _with("""
SELECT snapshot_date, segment, as_of, capture_id, code, short_name, rating, rating_rank, term, issue_size,
       start_ts, expire_ts, is_listed, redeem_price, coupons FROM dt""")
REDEMPTION_PRICE_SQL = _with("SELECT capture_id, code, redeem_price FROM tv")
COUPON_SCHEDULE_SQL = _with("SELECT capture_id, code, coupons, CAST(len(coupons) AS INTEGER) AS n_coupons FROM tv")
RATING_RANK_SQL = _with("SELECT capture_id, code, rating, rating_rank FROM tv")
REMAINING_COUPONS_SQL = _with(
    "SELECT snapshot_date, segment, code, CAST(len(coupons) AS INTEGER) AS n_coupons, remaining FROM dtv")
YEARS_LEFT_SQL = _with("SELECT snapshot_date, segment, code, expire_ts, years_left FROM dtv")
DOUBLE_LOW_SQL = _with("SELECT snapshot_date, segment, code, price, premium, price + premium AS double_low FROM dq")
ENRICHED_BONDS_SQL = _with("""
SELECT snapshot_date, segment, code, name, price, pchange, double_low, premium, convert_value, stock_price,
       bond_value, rating, rating_rank, issue_size, years_left, anchor, buy_ceiling, is_overpriced,
       anchor_source, expire_ts, is_listed FROM enr2""")
ANCHOR_SOURCES_SQL = _with("""
SELECT snapshot_date, anchor_source, count(*) AS bonds, count(*) FILTER (WHERE is_overpriced) AS overpriced,
       avg(anchor) AS mean_anchor
FROM univ GROUP BY snapshot_date, anchor_source""")
QUOTES_WITHOUT_TERMS_SQL = _with("""
SELECT q.snapshot_date, q.segment, q.code, count(*) AS quote_rows, max(q.price) AS max_price
FROM dq q
WHERE NOT EXISTS (SELECT 1 FROM dt t WHERE t.snapshot_date = q.snapshot_date AND t.segment = q.segment
                  AND t.code = q.code)
GROUP BY q.snapshot_date, q.segment, q.code""")
TRADABLE_UNIVERSE_SQL = _with(f"SELECT {_UNIV} FROM univ")
RATING_SCREEN_SQL = _with(f"SELECT {_UNIV} FROM univ WHERE rating_rank >= 16")
ISSUE_SIZE_SCREEN_SQL = _with(f"SELECT {_UNIV} FROM univ WHERE coalesce(issue_size, 0) BETWEEN 2 AND 30")
PRICE_PREMIUM_SCREEN_SQL = _with(f"SELECT {_UNIV} FROM univ WHERE price <= 130 AND coalesce(premium, 0) >= 0")
SCREEN_CANDIDATES_SQL = _with(f"SELECT {_LIST} FROM cands_ranked")
REDEMPTION_WATCH_SQL = _with(f"SELECT {_LIST} FROM watch_ranked")
MARKET_RANKING_SQL = _with(f"""
SELECT {_LIST} FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY snapshot_date ORDER BY double_low ASC NULLS LAST, code) AS INTEGER)
            AS rank FROM univ)""")
TOP_CANDIDATES_SQL = _with(f"SELECT {_LIST} FROM cands_ranked WHERE rank <= 20")
TOP_WATCH_SQL = _with(f"SELECT {_LIST} FROM watch_ranked WHERE rank <= 10")
SCREEN_ATTRITION_SQL = _with("""
SELECT r.run_date AS snapshot_date,
       CAST(count(u.snapshot_date) AS BIGINT) AS tradable,
       CAST(count(*) FILTER (WHERE u.snapshot_date IS NOT NULL AND NOT coalesce(u.rating_rank >= 16, false))
         AS BIGINT) AS rating_fail,
       CAST(count(*) FILTER (WHERE u.snapshot_date IS NOT NULL AND NOT (coalesce(u.issue_size, 0) BETWEEN 2 AND 30))
         AS BIGINT) AS size_fail,
       CAST(count(*) FILTER (WHERE NOT (u.price <= 130 AND coalesce(u.premium, 0) >= 0)) AS BIGINT)
         AS price_premium_fail,
       CAST(count(*) FILTER (WHERE u.rating_rank >= 16) AS BIGINT) AS after_rating,
       CAST(count(*) FILTER (WHERE u.rating_rank >= 16 AND coalesce(u.issue_size, 0) BETWEEN 2 AND 30) AS BIGINT)
         AS after_size,
       CAST(count(*) FILTER (WHERE u.rating_rank >= 16 AND coalesce(u.issue_size, 0) BETWEEN 2 AND 30
                               AND u.price <= 130 AND coalesce(u.premium, 0) >= 0) AS BIGINT) AS candidates
FROM run_dates r LEFT JOIN univ u ON u.snapshot_date = r.run_date
GROUP BY r.run_date""")
TRADABLE_COUNT_SQL = _with("SELECT snapshot_date, tradable_count FROM stats")
MARKET_MEDIANS_SQL = _with("SELECT snapshot_date, price_median, premium_median, dl_median FROM stats")
MEAN_PRICE_SQL = _with("SELECT snapshot_date, price_mean FROM stats")
THRESHOLD_COUNTS_SQL = _with("SELECT snapshot_date, cheap_count, watch_count, dl130_count, dl140_count FROM stats")
VALUATION_REGIME_SQL = _with(
    f"SELECT snapshot_date, price_median, {_regime('price_median')} AS regime, "
    f"{_label(_regime('price_median'))} AS label FROM stats")
STAY_OUT_SIGNAL_SQL = _with("SELECT snapshot_date, dl130_count, dl130_count < 15 AS stay_out FROM stats")
MARKET_SUMMARY_SQL = _with("SELECT * FROM summary")
HEADLINE_METRICS_SQL = _with("""
SELECT snapshot_date, metric, value FROM (
  SELECT snapshot_date, 'tradable_count' AS metric, CAST(tradable_count AS VARCHAR) AS value FROM summary
  UNION ALL SELECT snapshot_date, 'price_median', printf('%.2f', price_median) FROM summary
  UNION ALL SELECT snapshot_date, 'dl_median', printf('%.2f', dl_median) FROM summary
  UNION ALL SELECT snapshot_date, 'dl130_count', CAST(dl130_count AS VARCHAR) FROM summary
  UNION ALL SELECT snapshot_date, 'watch_count', CAST(watch_count AS VARCHAR) FROM summary
  UNION ALL SELECT snapshot_date, 'stay_out', CASE WHEN stay_out THEN 'true' ELSE 'false' END FROM summary)""")
SEGMENT_SUMMARY_SQL = _with("""
SELECT snapshot_date, segment, count(*) AS tradable_count, median(price) AS price_median,
       count(*) FILTER (WHERE double_low < 130) AS dl130_count
FROM univ GROUP BY snapshot_date, segment""")
INPUT_CHECK_SQL = _with(
    "SELECT *, quote_rows > 0 AND terms_rows > 0 AS ok FROM checks")
STALE_SNAPSHOT_DAYS_SQL = _with("""
SELECT g.snapshot_date, g.segment, g.feed, r.capture_id, r.source_date, r.age_days
FROM grid g LEFT JOIN res r ON r.snapshot_date = g.snapshot_date AND r.segment = g.segment AND r.feed = g.feed
WHERE r.capture_id IS NULL OR r.source_date < g.snapshot_date""")
CLAUSE_PARSE_COVERAGE_SQL = _with("""
SELECT capture_id, count(*) AS rows, count(*) FILTER (WHERE redeem_price IS NOT NULL) AS with_price,
       count(*) FILTER (WHERE len(coupons) > 0) AS with_coupons,
       count(*) FILTER (WHERE start_ts IS NOT NULL) AS with_start,
       count(*) FILTER (WHERE redeem_price IS NOT NULL AND len(coupons) > 0 AND start_ts IS NOT NULL) AS clause_ready,
       count(*) FILTER (WHERE coupon_text IS NULL) AS null_coupon_text,
       count(*) FILTER (WHERE redeem_text IS NULL) AS null_redeem_text
FROM tv GROUP BY capture_id""")
LANDING_LATENCY_SQL = _with("""
SELECT q.capture_id, count(*) AS rows, count(DISTINCT q.page_no) AS pages,
       CAST(max(floor((epoch_us(q.landed_at) - epoch_us(q.captured_at)) / 1000000.0)) AS BIGINT) AS max_delay_s,
       count(*) FILTER (WHERE epoch_us(q.landed_at) - epoch_us(q.captured_at) > 86400000000) AS late_rows,
       bool_or(l.capture_id IS NOT NULL) AS logged
FROM quote_capture q LEFT JOIN capture_log l ON l.capture_id = q.capture_id
GROUP BY q.capture_id""")
_AUDIT = """
SELECT ids.capture_id, l.segment, l.status, l.pages_landed,
       CAST(coalesce(a.pages_seen, 0) AS BIGINT) AS pages_seen, CAST(coalesce(a.rows, 0) AS BIGINT) AS rows,
       CAST(coalesce(a.rows, 0) - coalesce(a.pairs, 0) AS BIGINT) AS repeated_rows,
       CASE WHEN l.capture_id IS NULL THEN 'unlogged'
            WHEN l.status IS DISTINCT FROM 'complete' THEN 'incomplete'
            WHEN coalesce(a.pages_seen, 0) <> l.pages_landed THEN 'mismatch' ELSE 'ok' END AS verdict
FROM (SELECT capture_id FROM capture_log WHERE feed = 'quotes' UNION SELECT capture_id FROM quote_capture) ids
LEFT JOIN capture_log l ON l.capture_id = ids.capture_id
LEFT JOIN (SELECT capture_id, count(*) AS rows, count(DISTINCT page_no) AS pages_seen,
                  count(DISTINCT (page_no, code)) AS pairs
           FROM qr GROUP BY capture_id) a ON a.capture_id = ids.capture_id"""
CAPTURE_AUDIT_SQL = _with(_AUDIT)
QUARANTINE_ROWS_SQL = _with(f"""
SELECT q.capture_id, q.page_no, q.captured_at, q.landed_at, q.f12, q.f14, q.f2, q.f3, q.f227, q.f235,
       q.f236, q.f237, q.f240, a.verdict
FROM quote_capture q JOIN ({_AUDIT}) a ON a.capture_id = q.capture_id
WHERE a.verdict <> 'ok'""")
HISTORY_IMPORT_LEGACY_SQL = _with("SELECT * FROM legacy")
NEW_HISTORY_ROWS_SQL = _with("SELECT * FROM new_rows")
HISTORY_TABLE_SQL = _with("SELECT * FROM hist")
HISTORY_LISTING_SQL = _with("""
SELECT CAST(row_number() OVER (ORDER BY snapshot_date) AS INTEGER) AS position, snapshot_date, price_median,
       dl_median, dl130_count, watch_count, regime, stay_out, strftime(snapshot_date, '%Y%m%d') AS archive_key,
       count(*) OVER () AS total_days
FROM hist""")
NORMALIZE_TRENDS_SQL = _with("SELECT * FROM trends WHERE n >= 2")
HISTORY_CSV_EXPORT_SQL = _with(f"""
SELECT strftime(snapshot_date, '%Y%m%d') AS date, price_median, price_mean, premium_median, dl_median,
       dl130_count, dl140_count, watch_count AS redeem_watch, {_label('regime')} AS verdict,
       CASE WHEN stay_out THEN '触发' WHEN NOT stay_out THEN '未触发' END AS empty_signal
FROM hist""")
REGIME_HISTORY_CHECK_SQL = _with(f"""
SELECT * FROM (
  SELECT snapshot_date, price_median, regime, {_regime('price_median')} AS implied_regime, dl130_count, stay_out,
         dl130_count < 15 AS implied_stay_out
  FROM hist)
WHERE NOT coalesce(regime = implied_regime, false) OR NOT coalesce(stay_out = implied_stay_out, false)""")
REGIME_SPELLS_SQL = _with("""
SELECT min(snapshot_date) AS start_date, max(snapshot_date) AS end_date, count(*) AS days,
       any_value(regime) AS regime, any_value(stay_out) AS stay_out
FROM (
  SELECT *, sum(CASE WHEN prev_regime IS NOT DISTINCT FROM regime AND prev_out IS NOT DISTINCT FROM stay_out
                      AND pos > 1 THEN 0 ELSE 1 END) OVER (ORDER BY snapshot_date) AS spell
  FROM (SELECT *, lag(regime) OVER (ORDER BY snapshot_date) AS prev_regime,
               lag(stay_out) OVER (ORDER BY snapshot_date) AS prev_out,
               row_number() OVER (ORDER BY snapshot_date) AS pos FROM hist))
GROUP BY spell""")
ARCHIVED_TRENDS_SQL = _with("""
SELECT a.snapshot_date AS archive_date, t.metric, t.snapshot_date, t.i,
       CAST(count(*) OVER (PARTITION BY a.snapshot_date, t.metric) AS INTEGER) AS n,
       CASE WHEN max(t.value) OVER w = min(t.value) OVER w THEN 0.0
            ELSE (t.value - min(t.value) OVER w) / (max(t.value) OVER w - min(t.value) OVER w) END AS scaled
FROM (SELECT DISTINCT snapshot_date FROM hist) a JOIN trends t ON t.snapshot_date <= a.snapshot_date
WINDOW w AS (PARTITION BY a.snapshot_date, t.metric)
QUALIFY count(*) OVER (PARTITION BY a.snapshot_date, t.metric) >= 2""")
OVERPRICED_FLAG_FLIPS_SQL = _with("""
SELECT * FROM (
  SELECT segment, code, lag(snapshot_date) OVER w AS prev_date, snapshot_date, lag(flag) OVER w AS prev_flag,
         flag, lag(price) OVER w AS prev_price, price
  FROM (SELECT snapshot_date, segment, code, bool_or(is_overpriced) AS flag, max(price) AS price
        FROM univ GROUP BY ALL)
  WINDOW w AS (PARTITION BY segment, code ORDER BY snapshot_date))
WHERE prev_date IS NOT NULL AND prev_flag <> flag""")
CANDIDATE_DAYS_SQL = _with("""
SELECT segment, code, count(DISTINCT snapshot_date) AS days, min(snapshot_date) AS first_date,
       max(snapshot_date) AS last_date, CAST(min(rank) AS INTEGER) AS best_rank,
       count(DISTINCT snapshot_date) FILTER (WHERE rank <= 20) AS top20_days
FROM cands_ranked GROUP BY segment, code""")
CANDIDATE_STREAKS_SQL = _with("""
, days AS (SELECT run_date AS snapshot_date, row_number() OVER (ORDER BY run_date) AS day_no FROM run_dates)
, on_list AS (SELECT DISTINCT c.segment, c.code, c.snapshot_date, d.day_no
              FROM cands_ranked c JOIN days d ON d.snapshot_date = c.snapshot_date)
, islands AS (SELECT *, day_no - row_number() OVER (PARTITION BY segment, code ORDER BY day_no) AS island FROM on_list)
, streaks AS (SELECT segment, code, island, count(*) AS days, min(snapshot_date) AS start_date,
                     max(snapshot_date) AS end_date, max(day_no) AS last_no
              FROM islands GROUP BY segment, code, island)
, best AS (SELECT * FROM streaks
           QUALIFY row_number() OVER (PARTITION BY segment, code ORDER BY days DESC, start_date DESC) = 1)
SELECT b.segment, b.code, a.streaks, b.days AS longest_days, b.start_date AS longest_start,
       b.end_date AS longest_end, a.current_days, a.current_days > 0 AS running
FROM best b JOIN (
  SELECT segment, code, count(*) AS streaks,
         CAST(coalesce(max(days) FILTER (WHERE last_no = (SELECT count(*) FROM run_dates)), 0) AS BIGINT) AS current_days
  FROM streaks GROUP BY segment, code) a ON a.segment = b.segment AND a.code = b.code""")
ANCHOR_DISCOUNT_RANKING_SQL = _with("""
SELECT snapshot_date,
       CAST(row_number() OVER (PARTITION BY snapshot_date ORDER BY price / buy_ceiling, code) AS INTEGER) AS rank,
       segment, code, name, price, anchor, buy_ceiling, anchor_source, price / buy_ceiling AS to_ceiling,
       buy_ceiling - price AS headroom, double_low, is_overpriced
FROM cands WHERE anchor > 0""")
TOP20_TURNOVER_SQL = _with("""
SELECT d.run_date AS snapshot_date,
  (SELECT count(*) FROM (SELECT DISTINCT segment, code FROM cands_ranked WHERE rank <= 20 AND snapshot_date = d.run_date
                         EXCEPT SELECT DISTINCT segment, code FROM cands_ranked WHERE rank <= 20 AND snapshot_date = d.prev)) AS entered,
  (SELECT count(*) FROM (SELECT DISTINCT segment, code FROM cands_ranked WHERE rank <= 20 AND snapshot_date = d.prev
                         EXCEPT SELECT DISTINCT segment, code FROM cands_ranked WHERE rank <= 20 AND snapshot_date = d.run_date)) AS exited,
  (SELECT count(*) FROM (SELECT DISTINCT segment, code FROM cands_ranked WHERE rank <= 20 AND snapshot_date = d.run_date
                         INTERSECT SELECT DISTINCT segment, code FROM cands_ranked WHERE rank <= 20 AND snapshot_date = d.prev)) AS kept
FROM (SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS prev FROM run_dates) d
WHERE d.prev IS NOT NULL""")
RATING_MIGRATIONS_SQL = _with("""
SELECT * FROM (
  SELECT segment, code, lag(capture_id) OVER w AS prev_capture_id, capture_id,
         CAST(lag(rank) OVER w AS INTEGER) AS prev_rank, CAST(rank AS INTEGER) AS rank,
         CASE WHEN rank < lag(rank) OVER w THEN 'down' ELSE 'up' END AS direction
  FROM (SELECT l.segment, t.code, t.capture_id, l.started_at, min(t.rating_rank) AS rank
        FROM tv t JOIN capture_log l ON l.capture_id = t.capture_id
        WHERE l.feed = 'terms' AND l.status = 'complete' AND t.rating_rank IS NOT NULL
        GROUP BY ALL)
  WINDOW w AS (PARTITION BY segment, code ORDER BY started_at, capture_id))
WHERE prev_capture_id IS NOT NULL AND prev_rank <> rank""")
DISPLAY_COLUMNS_SQL = _with("""
SELECT 'candidates' AS list, snapshot_date, rank, code, name,
       coalesce(printf('%.2f', price), '—') AS price_text, coalesce(printf('%.1f', double_low), '—') AS double_low_text,
       coalesce(printf('%.1f', premium) || '%', '—') AS premium_text, coalesce(printf('%.1f', issue_size), '—') AS size_text,
       CASE WHEN is_overpriced THEN '偏贵' ELSE '—' END AS tag
FROM cands_ranked WHERE rank <= 20
UNION ALL
SELECT 'watch', snapshot_date, rank, code, name, coalesce(printf('%.2f', price), '—'),
       coalesce(printf('%.1f', double_low), '—'), coalesce(printf('%.1f', premium) || '%', '—'), NULL, NULL
FROM watch_ranked WHERE rank <= 10""")
DAILY_DIGEST_SQL = _with(f"""
SELECT snapshot_date, CASE WHEN stay_out THEN '空仓观望' ELSE '可关注' END AS stance,
       '可转债双低 ' || strftime(snapshot_date, '%Y%m%d') || ' · ' || CASE WHEN stay_out THEN '空仓观望' ELSE '可关注' END AS title,
       concat_ws(chr(10),
         '估值水位：' || {_label('regime')},
         '可交易：' || CAST(tradable_count AS VARCHAR) || '只',
         '价格中位数：' || coalesce(CAST(price_median AS VARCHAR), 'nan'),
         '双低值中位数：' || coalesce(CAST(dl_median AS VARCHAR), 'nan'),
         '双低<130数量：' || CAST(dl130_count AS VARCHAR),
         '强赎关注区：' || CAST(watch_count AS VARCHAR) || '只',
         '空仓信号：' || CASE WHEN stay_out THEN '触发' ELSE '未触发' END) AS body
FROM summary""")
LATEST_SNAPSHOT_SQL = _with("""
SELECT * FROM (
  SELECT snapshot_date, 'metric' AS section,
         CAST(CASE metric WHEN 'tradable_count' THEN 1 WHEN 'price_median' THEN 2 WHEN 'dl_median' THEN 3
              WHEN 'dl130_count' THEN 4 WHEN 'watch_count' THEN 5 ELSE 6 END AS INTEGER) AS position,
         metric, value, CAST(NULL AS VARCHAR) AS code
  FROM (
    SELECT snapshot_date, 'tradable_count' AS metric, CAST(tradable_count AS VARCHAR) AS value FROM summary
    UNION ALL SELECT snapshot_date, 'price_median', printf('%.2f', price_median) FROM summary
    UNION ALL SELECT snapshot_date, 'dl_median', printf('%.2f', dl_median) FROM summary
    UNION ALL SELECT snapshot_date, 'dl130_count', CAST(dl130_count AS VARCHAR) FROM summary
    UNION ALL SELECT snapshot_date, 'watch_count', CAST(watch_count AS VARCHAR) FROM summary
    UNION ALL SELECT snapshot_date, 'stay_out', CASE WHEN stay_out THEN 'true' ELSE 'false' END FROM summary)
  UNION ALL SELECT snapshot_date, 'candidates', rank, NULL, NULL, code FROM cands_ranked WHERE rank <= 20
  UNION ALL SELECT snapshot_date, 'watch', rank, NULL, NULL, code FROM watch_ranked WHERE rank <= 10)
WHERE snapshot_date = (SELECT max(snapshot_date) FROM summary)""")


TERMS_VERSIONS_SQL = _with(f"""
, seen AS (
  SELECT l.segment, t.code, l.started_at, l.capture_id, min({_RATING_CASE}) AS rating_rank,
         min(t.issue_size) AS issue_size, min(t.is_listed) AS is_listed, min(t.expire_ts) AS expire_ts
  FROM tr t JOIN capture_log l ON l.capture_id = t.capture_id
  WHERE l.feed = 'terms' AND l.status = 'complete' AND t.code IS NOT NULL
  GROUP BY l.segment, t.code, l.started_at, l.capture_id
),
known AS (
  SELECT segment, code, started_at, capture_id,
         last_value(rating_rank IGNORE NULLS) OVER w AS rating_rank, last_value(issue_size IGNORE NULLS) OVER w AS issue_size,
         last_value(is_listed IGNORE NULLS) OVER w AS is_listed, last_value(expire_ts IGNORE NULLS) OVER w AS expire_ts
  FROM seen WINDOW w AS (PARTITION BY segment, code ORDER BY started_at, capture_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
steps AS (
  SELECT *, row_number() OVER w = 1 OR rating_rank IS DISTINCT FROM lag(rating_rank) OVER w
         OR issue_size IS DISTINCT FROM lag(issue_size) OVER w OR is_listed IS DISTINCT FROM lag(is_listed) OVER w
         OR expire_ts IS DISTINCT FROM lag(expire_ts) OVER w AS changed
  FROM known WINDOW w AS (PARTITION BY segment, code ORDER BY started_at, capture_id)
),
numbered AS (
  SELECT *, CAST(sum(CAST(changed AS INTEGER)) OVER (PARTITION BY segment, code ORDER BY started_at, capture_id) AS INTEGER) AS version
  FROM steps
),
stretches AS (
  SELECT segment, code, version, min(started_at) AS valid_from, any_value(rating_rank) AS rating_rank,
         any_value(issue_size) AS issue_size, any_value(is_listed) AS is_listed, any_value(expire_ts) AS expire_ts, count(*) AS runs
  FROM numbered GROUP BY segment, code, version
)
SELECT segment, code, version, valid_from, lead(valid_from) OVER (PARTITION BY segment, code ORDER BY version) AS valid_to,
       rating_rank, issue_size, is_listed, expire_ts, runs FROM stretches""")
FAILOVER_BOARD_SQL = _with("""
, sources(source, priority) AS (VALUES ('mirror-a', 1), ('mirror-b', 2), ('mirror-c', 3), ('cache', 4), ('legacy', 5)),
eligible AS (
  SELECT r.run_date AS snapshot_date, l.segment, CAST(l.started_at AS DATE) AS source_date, l.source, l.capture_id,
         row_number() OVER (PARTITION BY r.run_date, l.segment ORDER BY CAST(l.started_at AS DATE) DESC, s.priority,
                            l.started_at DESC, l.capture_id DESC) AS choice
  FROM run_dates r JOIN capture_log l ON l.started_at <= CAST(r.run_date AS TIMESTAMP) + INTERVAL 14 HOUR
  JOIN sources s ON s.source = l.source
  WHERE l.feed = 'quotes' AND l.capture_id IN (SELECT capture_id FROM quote_capture)
)
SELECT e.snapshot_date, e.segment, e.source_date, e.source, e.capture_id, q.page_no, q.code, q.name, q.price, q.pchange,
       q.bond_value, q.stock_price, q.convert_value, q.premium, q.redeem_trig
FROM eligible e JOIN qr q ON q.capture_id = e.capture_id WHERE e.choice = 1""")
CALL_TRIGGER_PROGRESS_SQL = _with("""
, fresh AS (SELECT * FROM dq WHERE source_date = snapshot_date AND isodow(snapshot_date) <= 5),
days AS (
  SELECT segment, snapshot_date, row_number() OVER (PARTITION BY segment ORDER BY snapshot_date) AS day
  FROM (SELECT DISTINCT segment, snapshot_date FROM fresh)
),
met AS (
  SELECT f.segment, f.code, f.snapshot_date, d.day, bool_or(coalesce(f.stock_price >= f.redeem_trig, false)) AS met
  FROM fresh f JOIN days d ON d.segment = f.segment AND d.snapshot_date = f.snapshot_date
  WHERE f.code IS NOT NULL GROUP BY ALL
),
counted AS (
  SELECT a.snapshot_date, a.segment, a.code, count(*) FILTER (WHERE b.met) AS days_met
  FROM met a JOIN met b ON b.segment = a.segment AND b.code = a.code AND b.day BETWEEN a.day - 29 AND a.day
  GROUP BY ALL
)
SELECT snapshot_date, segment, code, days_met, days_met >= 15 AS is_callable,
       min(CASE WHEN days_met >= 15 THEN snapshot_date END) OVER (PARTITION BY segment, code ORDER BY snapshot_date) AS first_callable
FROM counted""")
DOUBLE_LOW_BACKTEST_SQL = _with("""
, periods AS (
  SELECT run_date AS snapshot_date, lead(run_date) OVER (ORDER BY run_date) AS next_date FROM run_dates
),
prices AS (SELECT snapshot_date, code, max(price) AS price FROM univ WHERE code IS NOT NULL GROUP BY ALL),
moves AS (
  SELECT p.snapshot_date, p.code, coalesce(n.price / p.price - 1, 0) AS gain,
         (p.snapshot_date, p.code) IN (SELECT (snapshot_date, code) FROM cands_ranked WHERE rank <= 20) AS listed
  FROM prices p JOIN periods d ON d.snapshot_date = p.snapshot_date
  LEFT JOIN prices n ON n.snapshot_date = d.next_date AND n.code = p.code
),
per_day AS (
  SELECT d.snapshot_date, d.next_date, count(*) FILTER (WHERE m.listed) AS held,
         coalesce(avg(m.gain) FILTER (WHERE m.listed), 0) AS list_return, coalesce(avg(m.gain), 0) AS market_return
  FROM periods d LEFT JOIN moves m ON m.snapshot_date = d.snapshot_date WHERE d.next_date IS NOT NULL GROUP BY ALL
),
returns AS (
  SELECT p.*, s.stay_out, CASE WHEN s.stay_out THEN 0.0 ELSE list_return END AS strategy_return
  FROM per_day p JOIN summary s ON s.snapshot_date = p.snapshot_date
)
SELECT snapshot_date, next_date, held, stay_out, list_return, strategy_return, market_return,
       product(1 + strategy_return) OVER (ORDER BY snapshot_date) AS nav,
       product(1 + market_return) OVER (ORDER BY snapshot_date) AS market_nav
FROM returns""")

# The same chain of steps, in which only quote runs that had landed by the day's run can be picked.
_BASE_KNOWN = _BASE.replace(
    "FROM grid g JOIN capture_log c\n",
    """FROM grid g JOIN run_dates d ON d.run_date = g.snapshot_date
  JOIN (SELECT l.*, (SELECT max(landed_at) FROM quote_capture q WHERE q.capture_id = l.capture_id) AS last_landed
        FROM capture_log l) c
""",
).replace(
    "AND c.started_at <= g.as_of\n",
    "AND c.started_at <= g.as_of\n    AND (c.feed = 'terms' OR c.last_landed IS NULL OR c.last_landed <= d.run_at)\n",
)
LATE_DATA_RESTATEMENT_SQL = f"""
WITH now AS (WITH {_BASE.strip()} SELECT * FROM summary),
then_known AS (WITH {_BASE_KNOWN.strip()} SELECT * FROM summary),
runs_now AS (WITH {_BASE.strip()} SELECT * FROM res WHERE feed = 'quotes'),
runs_then AS (WITH {_BASE_KNOWN.strip()} SELECT * FROM res WHERE feed = 'quotes'),
late AS (
  SELECT a.snapshot_date, count(*) AS n FROM runs_now a
  LEFT JOIN runs_then b ON b.snapshot_date = a.snapshot_date AND b.segment = a.segment
  WHERE a.capture_id IS DISTINCT FROM b.capture_id GROUP BY a.snapshot_date
)
SELECT a.snapshot_date, coalesce(l.n, 0) AS late_segments, k.tradable_count AS known_tradable_count, a.tradable_count,
       k.price_median AS known_price_median, a.price_median, k.dl130_count AS known_dl130_count, a.dl130_count,
       k.regime AS known_regime, a.regime, k.stay_out AS known_stay_out, a.stay_out,
       k.tradable_count IS DISTINCT FROM a.tradable_count OR k.price_median IS DISTINCT FROM a.price_median
       OR k.dl130_count IS DISTINCT FROM a.dl130_count OR k.regime IS DISTINCT FROM a.regime
       OR k.stay_out IS DISTINCT FROM a.stay_out AS restated
FROM now a JOIN then_known k ON k.snapshot_date = a.snapshot_date LEFT JOIN late l ON l.snapshot_date = a.snapshot_date"""
REPORT_COLUMNS_CN_SQL = _with("""
SELECT snapshot_date, rank, code AS "转债代码", name AS "转债名称", price AS "转债价格", pchange AS "转债涨跌%",
       double_low AS "双低值", premium AS "转股溢价率%", convert_value AS "转股价值", stock_price AS "正股价",
       bond_value AS "纯债价值", rating AS "评级", issue_size AS "发行规模(亿)", years_left AS "剩余年限",
       anchor AS "剩余本息锚", buy_ceiling AS "买入上限", is_overpriced AS "价格超买入上限", anchor_source AS "锚来源",
       expire_ts AS "到期日", is_listed AS "存续"
FROM cands_ranked""")
CALL_ALERTS = """
, ordered AS (
  SELECT *, is_callable AND NOT coalesce(lag(is_callable) OVER (PARTITION BY segment, code ORDER BY snapshot_date), false) AS begins
  FROM progress
),
numbered AS (
  SELECT *, CAST(count(*) FILTER (WHERE begins) OVER (PARTITION BY segment, code ORDER BY snapshot_date) AS INTEGER) AS alert_no FROM ordered
)
SELECT segment, code, alert_no, min(snapshot_date) AS alert_date, max(snapshot_date) AS last_callable, max(days_met) AS max_days_met
FROM numbered WHERE is_callable GROUP BY segment, code, alert_no"""
LIVE_CALL_WATCH_SQL = f"WITH progress AS ({CALL_TRIGGER_PROGRESS_SQL}){CALL_ALERTS}"
LATE_PAGE_MATCH_STREAM_SQL = """
SELECT * FROM page_log p
WHERE p.fetched_at + INTERVAL 1 HOUR < (SELECT max(fetched_at) FROM page_log)
  AND p.fetched_at + INTERVAL 1 HOUR < (SELECT max(landed_at) FROM quote_capture)
  AND NOT EXISTS (SELECT 1 FROM quote_capture q WHERE q.capture_id = p.capture_id AND q.page_no = p.page_no
                  AND q.landed_at BETWEEN p.fetched_at AND p.fetched_at + INTERVAL 1 HOUR)"""
SCRAPE_OUTAGES_SQL = """
WITH runs AS (SELECT segment, CAST(started_at AS DATE) AS day, coalesce(status = 'complete', false) AS ok FROM capture_log WHERE feed = 'quotes'),
days AS (SELECT run_date AS day, row_number() OVER (ORDER BY run_date) AS i FROM run_dates WHERE isodow(run_date) <= 5),
firsts AS (SELECT segment, min(day) AS day FROM runs WHERE ok GROUP BY segment),
bad AS (
  SELECT f.segment, d.day, d.i, d.i - row_number() OVER (PARTITION BY f.segment ORDER BY d.i) AS island
  FROM firsts f JOIN days d ON d.day >= f.day
  WHERE NOT EXISTS (SELECT 1 FROM runs r WHERE r.segment = f.segment AND r.ok AND r.day = d.day)
),
outages AS (SELECT segment, min(day) AS first_day, max(day) AS last_day, count(*) AS weekdays FROM bad GROUP BY segment, island)
SELECT o.segment, o.first_day, o.last_day, o.weekdays,
       (SELECT count(*) FROM runs r WHERE r.segment = o.segment AND NOT r.ok AND r.day BETWEEN o.first_day AND o.last_day) AS failed_runs,
       o.last_day = (SELECT max(day) FROM days) AS is_open
FROM outages o"""
UNDOMINATED_BONDS_SQL = _with("""
, board AS MATERIALIZED (
  SELECT snapshot_date, segment, code, price, premium, years_left FROM univ
  WHERE price IS NOT NULL AND premium IS NOT NULL AND years_left IS NOT NULL
)
SELECT * FROM board a WHERE NOT EXISTS (
  SELECT 1 FROM board b WHERE b.snapshot_date = a.snapshot_date AND b.price <= a.price AND b.premium <= a.premium
    AND b.years_left >= a.years_left AND (b.price < a.price OR b.premium < a.premium OR b.years_left > a.years_left))""")
MARKET_CUBE_SQL = _with("""
, board AS (
  SELECT u.segment, u.rating_rank, s.regime, u.code,
         coalesce(u.rating_rank >= 16, false) AND coalesce(u.issue_size, 0) BETWEEN 2 AND 30 AND u.price <= 130
         AND coalesce(u.premium, 0) >= 0 AS passes
  FROM univ u JOIN summary s ON s.snapshot_date = u.snapshot_date
)
SELECT grouping(segment) = 0 AS by_segment, grouping(rating_rank) = 0 AS by_rating, grouping(regime) = 0 AS by_regime,
       segment, rating_rank, regime, count(*) AS bond_days, count(*) FILTER (WHERE passes) AS candidate_days,
       count(DISTINCT code) AS bonds
FROM board GROUP BY CUBE (segment, rating_rank, regime)""")
FINAL_DATES_SQL = _with(f"""
, codes AS (
  SELECT capture_id, page_no, {_pad('f12')} AS code, min(landed_at) AS landed_at FROM quote_capture WHERE f12 IS NOT NULL GROUP BY ALL
),
landed AS (SELECT capture_id, page_no, count(*) AS n FROM codes GROUP BY ALL),
sent AS (SELECT capture_id, page_no, max(rows_sent) AS n FROM page_log GROUP BY ALL),
runs AS (
  SELECT l.capture_id,
         (SELECT count(*) FROM sent s WHERE s.capture_id = l.capture_id AND s.page_no BETWEEN 1 AND l.pages_expected) = l.pages_expected AS logged,
         (SELECT coalesce(sum(greatest(s.n - coalesce(d.n, 0), 0)), 0) FROM sent s LEFT JOIN landed d
            ON d.capture_id = s.capture_id AND d.page_no = s.page_no WHERE s.capture_id = l.capture_id) AS missing,
         (SELECT max(landed_at) FROM codes c WHERE c.capture_id = l.capture_id) AS last_landed
  FROM capture_log l
),
per_date AS (
  SELECT r.run_date AS snapshot_date, count(s.capture_id) AS boards, count(*) FILTER (WHERE u.logged AND u.missing = 0) AS proven_boards,
         CAST(coalesce(sum(u.missing), 0) AS BIGINT) AS missing_rows, max(u.last_landed) AS last_landed
  FROM run_dates r LEFT JOIN res s ON s.snapshot_date = r.run_date AND s.feed = 'quotes' LEFT JOIN runs u ON u.capture_id = s.capture_id
  GROUP BY r.run_date
)
SELECT snapshot_date, boards, proven_boards, missing_rows, boards > 0 AND boards = proven_boards AS is_final,
       CASE WHEN boards > 0 AND boards = proven_boards THEN last_landed END AS final_at
FROM per_date""")
CLAUSE_WORDINGS_SQL = _with("""
, unread AS (
  SELECT 'coupon' AS clause, segment, code, captured_at, coupon_text AS text FROM tv WHERE coupon_text IS NOT NULL AND len(coupons) = 0
  UNION ALL
  SELECT 'redemption', segment, code, captured_at, redeem_text FROM tv WHERE redeem_text IS NOT NULL AND redeem_price IS NULL
)
SELECT clause, regexp_replace(regexp_replace(text, '[\\s\\p{Z}]+', '', 'g'), '[0-9.０-９．]+', '#', 'g') AS wording, count(*) AS rows,
       count(DISTINCT (segment, code)) AS bonds, CAST(max(captured_at) AS DATE) AS last_seen
FROM unread GROUP BY ALL""")
COMPACT_CAPTURES_SQL = _with("""
, kept AS (SELECT DISTINCT capture_id FROM res WHERE feed = 'quotes')
SELECT l.segment, CAST(date_trunc('month', q.captured_at) AS DATE) AS month, count(DISTINCT q.capture_id) AS runs,
       count(DISTINCT k.capture_id) AS kept_runs, count(*) AS rows, count(k.capture_id) AS kept_rows
FROM quote_capture q LEFT JOIN capture_log l ON l.capture_id = q.capture_id LEFT JOIN kept k ON k.capture_id = q.capture_id
GROUP BY ALL""")
SCORE_RETURN_TEST_SQL = _with("""
, codes AS MATERIALIZED (
  SELECT snapshot_date, code, max(price) AS paid, min(double_low) AS double_low, min(price) AS price, min(premium) AS premium
  FROM univ WHERE code IS NOT NULL GROUP BY ALL
),
gains AS (
  SELECT a.*, coalesce(b.paid / a.paid - 1, 0) AS gain FROM codes a
  LEFT JOIN codes b ON b.code = a.code AND b.snapshot_date = a.snapshot_date + 28
  WHERE a.snapshot_date + 28 IN (SELECT run_date FROM run_dates) AND a.snapshot_date IN (SELECT run_date FROM run_dates)
),
long AS (
  SELECT snapshot_date, code, gain, 'double_low' AS score, double_low AS value FROM gains
  UNION ALL SELECT snapshot_date, code, gain, 'price', price FROM gains
  UNION ALL SELECT snapshot_date, code, gain, 'premium', premium FROM gains
),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY snapshot_date, score ORDER BY value)
            + (count(*) OVER (PARTITION BY snapshot_date, score, value) - 1) / 2.0 AS by_value,
         rank() OVER (PARTITION BY snapshot_date, score ORDER BY gain)
            + (count(*) OVER (PARTITION BY snapshot_date, score, gain) - 1) / 2.0 AS by_gain,
         row_number() OVER (PARTITION BY snapshot_date, score ORDER BY value, code) AS place,
         count(*) OVER (PARTITION BY snapshot_date, score) AS bonds
  FROM long WHERE value IS NOT NULL
)
SELECT snapshot_date, score, count(*) AS bonds,
       CASE WHEN min(by_value) < max(by_value) AND min(by_gain) < max(by_gain) THEN corr(by_value, by_gain) END AS rank_correlation,
       avg(gain) FILTER (WHERE place <= bonds // 5) AS low_fifth_return, avg(gain) AS market_return
FROM ranked GROUP BY snapshot_date, score""")
WALK_FORWARD_TUNING_SQL = _with("""
, settings AS (
  SELECT * FROM (VALUES (110), (120), (130)) a(max_price), (VALUES (16), (17), (18)) b(min_rating_rank), (VALUES (10), (20)) c(list_length)
),
periods AS (SELECT run_date AS day, lead(run_date) OVER (ORDER BY run_date) AS next_date FROM run_dates),
prices AS MATERIALIZED (SELECT snapshot_date, code, max(price) AS price FROM univ WHERE code IS NOT NULL GROUP BY ALL),
board AS MATERIALIZED (SELECT * FROM cands),
listed AS (
  SELECT DISTINCT s.*, snapshot_date, code FROM settings s JOIN (
    SELECT a.max_price AS m, a.min_rating_rank AS r, c.snapshot_date, c.code,
           row_number() OVER (PARTITION BY a.max_price, a.min_rating_rank, c.snapshot_date ORDER BY c.double_low NULLS LAST, c.code) AS place
    FROM (SELECT DISTINCT max_price, min_rating_rank FROM settings) a
    JOIN board c ON c.price <= a.max_price AND c.rating_rank >= a.min_rating_rank
  ) x ON x.m = s.max_price AND x.r = s.min_rating_rank AND x.place <= s.list_length
),
returns AS (
  SELECT l.max_price, l.min_rating_rank, l.list_length, l.snapshot_date, avg(coalesce(n.price / p.price - 1, 0)) AS gain
  FROM listed l JOIN periods d ON d.day = l.snapshot_date JOIN prices p ON p.snapshot_date = l.snapshot_date AND p.code = l.code
  LEFT JOIN prices n ON n.snapshot_date = d.next_date AND n.code = l.code GROUP BY ALL
),
monthly AS (
  SELECT CAST(date_trunc('month', d.day) AS DATE) AS month, s.max_price, s.min_rating_rank, s.list_length, product(1 + coalesce(r.gain, 0)) AS growth
  FROM periods d CROSS JOIN settings s LEFT JOIN returns r ON r.snapshot_date = d.day AND r.max_price = s.max_price
    AND r.min_rating_rank = s.min_rating_rank AND r.list_length = s.list_length
  WHERE d.next_date IS NOT NULL GROUP BY ALL
),
past AS (
  SELECT m.*, (SELECT product(e.growth) FROM monthly e WHERE e.month < m.month AND e.max_price = m.max_price
               AND e.min_rating_rank = m.min_rating_rank AND e.list_length = m.list_length) AS past_growth FROM monthly m
)
SELECT month, max_price, min_rating_rank, list_length, past_growth, growth AS month_growth,
       (SELECT growth FROM monthly u WHERE u.month = p.month AND u.max_price = 130 AND u.min_rating_rank = 16 AND u.list_length = 20) AS default_growth
FROM past p WHERE past_growth IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY month ORDER BY round(past_growth, 8) DESC, max_price, min_rating_rank DESC, list_length) = 1""")


def statements() -> dict[str, str]:
    """Statement of each query that has one, keyed by query name."""
    return {
        name[: -len("_SQL")].lower(): sql
        for name, sql in globals().items()
        if name.endswith("_SQL") and isinstance(sql, str)
    }
