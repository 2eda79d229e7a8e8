"""Screening parameters and the fixed vocabularies the screen depends on."""

from __future__ import annotations

from dataclasses import dataclass


# Credit rating scale from lowest to highest; the rank is the 1-based position.
RATING_SCALE = (
    "C", "CC", "CCC", "B-", "B", "B+", "BB-", "BB", "BB+",
    "BBB-", "BBB", "BBB+", "A-", "A", "A+", "AA-", "AA", "AA+", "AAA",
)

# Valuation regimes by median price, with the label text stored in the history.
REGIME_LABELS = {
    "low": "估值偏低/舒适区 —— 可积极建仓",
    "neutral": "中性区间 —— 正常轮动",
    "elevated": "估值偏高 —— 谨慎、控仓位",
    "high": "估值高位 —— 双低已失效，空仓观望",
}

# Stay-out signal text in the history file: triggered, not triggered.
SIGNAL_ON = "触发"
SIGNAL_OFF = "未触发"

# Stance shown in the daily alert: stay in cash, worth a look.
STANCE_OUT = "空仓观望"
STANCE_IN = "可关注"

# Tag shown for overpriced bonds in the lists, and the filler for empty cells.
OVERPRICED_TAG = "偏贵"
EMPTY_CELL = "—"

# Chinese numerals for coupon years one to nine, in order.
YEAR_NUMERALS = "一二三四五六七八九"

# Report columns in export order.
REPORT_COLUMNS = (
    "code", "name", "price", "pchange", "double_low", "premium", "convert_value",
    "stock_price", "bond_value", "rating", "issue_size", "years_left", "anchor",
    "buy_ceiling", "is_overpriced", "anchor_source", "expire_ts", "is_listed",
)

# Chinese export labels of the report columns, in the same order.
REPORT_LABELS_CN = (
    "转债代码", "转债名称", "转债价格", "转债涨跌%", "双低值", "转股溢价率%", "转股价值",
    "正股价", "纯债价值", "评级", "发行规模(亿)", "剩余年限", "剩余本息锚",
    "买入上限", "价格超买入上限", "锚来源", "到期日", "存续",
)

# Columns of the ranked lists (candidates, watch list, whole-market ranking).
LIST_COLUMNS = (
    "snapshot_date", "rank", "segment", "code", "name", "price", "double_low",
    "premium", "rating", "rating_rank", "issue_size", "years_left", "anchor",
    "buy_ceiling", "is_overpriced",
)

HISTORY_COLUMNS = (
    "snapshot_date", "price_median", "price_mean", "premium_median", "dl_median",
    "dl130_count", "dl140_count", "watch_count", "regime", "stay_out",
)


@dataclass(frozen=True)
class Params:
    """Thresholds of the daily screen.

    The three uses of 130 (candidate price cap, watch-list floor and the
    double-low breadth cut) are independent knobs.
    """

    buffer: float = 0.05
    min_rating_rank: int = 16
    size_min: float = 2.0
    size_max: float = 30.0
    min_opportunities: int = 15
    candidate_max_price: float = 130.0
    min_premium: float = 0.0
    watch_min_price: float = 130.0
    double_low_cuts: tuple[float, float] = (130.0, 140.0)
    cheap_price: float = 115.0
    regime_cuts: tuple[float, float, float] = (110.0, 125.0, 135.0)
    top_candidates: int = 20
    top_watch: int = 10
    valuation_hour: int = 14
    size_unit_high: float = 1000.0
    size_unit_low: float = 5.0


DEFAULT = Params()
