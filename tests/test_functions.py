"""Boundary cases of the column functions and the valuation, on small rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bondlens.functions.clauses import coupon_schedule, redemption_price
from bondlens.functions.parsing import pad_code, parse_date_key, round2, to_double, to_ts, years_left
from bondlens.functions.rating import rating_rank
from bondlens.operators.market import regime_of
from bondlens.operators.valuation import with_valuation

SIX = "第一年0.3%、第二年0.5%、第三年1.0%、第四年1.5%、第五年1.8%、第六年2.0%"
THREE = "第三年 1.5 %、第一年 0.5 %、第二年 1.0 %"
PCT110 = "按债券面值的110%赎回"


def one_col(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_to_double(spark):
    values = ["120.5", "-", "", "NaN", None, "0.000", "１２０．５", "　 7.25\t", "1.1.0", "1d", "Infinity", "+3",
              ".5", "1e5"]
    want = [120.5, None, None, None, None, 0.0, 120.5, 7.25, None, None, None, 3.0, 0.5, None]
    assert one_col(spark, values, to_double) == want


def test_pad_code(spark):
    assert one_col(spark, ["1234", "113051", "1234567", " 12 ", None], pad_code) == [
        "001234", "113051", "1234567", "000012", None]


def test_to_ts(spark):
    got = one_col(spark, ["2024-02-29", "2024-02-29 00:00:00", "20240229", "20240230", "待定", "2024/02/29", None], to_ts)
    d = dt.datetime(2024, 2, 29)
    assert got == [d, d, d, None, None, None, None]


def test_parse_date_key(spark):
    got = one_col(spark, ["20260822", "20260230", "2026082", "abcdefgh"], parse_date_key)
    assert got == [dt.date(2026, 8, 22), None, None, None]


def test_rating_rank(spark):
    got = one_col(spark, ["AA-", " AA ", "A+", "AAsti", "aa", "AAA", "C", "--", None, "\tAA+　"], rating_rank)
    assert got == [16, 17, 15, None, None, 19, 1, None, None, 18]


def test_round2_halves_to_even(spark):
    # 2.675 * 100 is exactly 267.5 in double arithmetic, so it rounds to the even 268.
    assert one_col(spark, [0.125, 0.135, 2.675, None], round2, "double") == [0.12, 0.14, 2.68, None]


def test_regime_cuts(spark):
    got = one_col(spark, [109.996, 110.0, 125.0, 135.0, None], regime_of, "double")
    assert got == ["low", "neutral", "elevated", "high", "high"]


def test_years_left(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2027, 8, 22), dt.datetime(2026, 8, 22, 14)), (dt.datetime(2026, 8, 22), dt.datetime(2026, 8, 22, 14))],
        "e timestamp_ntz, a timestamp_ntz",
    )
    got = [r[0] for r in df.select(years_left(F.col("e"), F.col("a"))).collect()]
    assert got == [364 / 365.25, -1 / 365.25]


def test_coupon_schedule(spark):
    texts = [SIX, THREE, "第一年为0.3%、第2年0.5%", None, "第一年1.1.0%、第二年0.5%", "第一年０．３%、第一年0.2%"]
    got = one_col(spark, texts, coupon_schedule)
    as_pairs = [[(e["year"], e["rate"]) for e in row] for row in got]
    # Rates are the clause's percentage divided by 100 in double arithmetic.
    assert as_pairs[0] == [(1, 0.3 / 100), (2, 0.5 / 100), (3, 1.0 / 100), (4, 1.5 / 100), (5, 1.8 / 100), (6, 2.0 / 100)]
    assert as_pairs[1] == [(1, 0.5 / 100), (2, 1.0 / 100), (3, 1.5 / 100)]
    assert as_pairs[2] == []
    assert as_pairs[3] == []
    assert as_pairs[4] == [(2, 0.5 / 100)]
    assert as_pairs[5] == [(1, 0.2 / 100), (1, 0.3 / 100)]


def test_redemption_price(spark):
    rows = [
        (SIX + "，到期赎回价为113元", "到期赎回价 108 元"),
        (SIX, PCT110 + "，到期赎回价 108 元"),
        (SIX, "按债券面值的 115 %赎回"),
        (SIX, "面值的1.1.0%"),
        (None, None),
        ("到期赎回价为1.1.0元", PCT110),
        (None, "面值的110％"),
    ]
    df = spark.createDataFrame(rows, "c string, r string")
    got = [x[0] for x in df.select(redemption_price(F.col("c"), F.col("r"))).collect()]
    assert got == [113.0, 108.0, 115.0, None, None, 110.0, None]


# The anchor cases: defaults changed one at a time.
ANCHOR_CASES = [
    ({}, 113.3),
    ({"coupon": SIX + "，到期赎回价为113元", "redeem": "到期赎回价 108 元"}, 116.3),
    ({"redeem": PCT110 + "，到期赎回价 108 元"}, 111.3),
    ({"start": dt.datetime(2021, 3, 1)}, 110.0),
    ({"start": dt.datetime(2026, 9, 1)}, 115.1),
    ({"start": dt.datetime(2024, 2, 29), "as_of": dt.datetime(2027, 2, 28)}, 111.8),
    ({"start": dt.datetime(2024, 2, 29), "as_of": dt.datetime(2027, 2, 27, 23, 59, 59)}, 113.3),
    ({"coupon": "第四年1.5%、第五年1.8%、第六年2.0%"}, 110.0),
    ({"coupon": THREE, "start": dt.datetime(2026, 3, 1)}, 111.0),
    ({"coupon": "第一年为0.3%、第2年0.5%"}, 95.0),
    ({"redeem": None}, 95.0),
    ({"start": None}, 95.0),
    ({"coupon": None, "redeem": None, "bond_value": None}, None),
    ({"redeem": "面值的1.1.0%"}, 95.0),
]


@pytest.mark.parametrize("change,anchor", ANCHOR_CASES)
def test_anchor(spark, change, anchor):
    row = {"coupon": SIX, "redeem": PCT110, "start": dt.datetime(2024, 3, 1),
           "as_of": dt.datetime(2026, 8, 22, 14), "bond_value": 95.0}
    row.update(change)
    df = spark.createDataFrame(
        [(row["coupon"], row["redeem"], row["start"], row["as_of"], row["bond_value"], 100.0, 10.0, None)],
        "coupon string, redeem string, start_ts timestamp_ntz, as_of timestamp_ntz, bond_value double, "
        "price double, premium double, expire_ts timestamp_ntz",
    )
    df = df.withColumns({
        "redeem_price": redemption_price(F.col("coupon"), F.col("redeem")),
        "coupons": coupon_schedule(F.col("coupon")),
    })
    r = with_valuation(df).collect()[0]
    if anchor is None:
        assert r["anchor"] is None and r["anchor_source"] is None and r["buy_ceiling"] is None
    else:
        assert r["anchor"] == pytest.approx(anchor, abs=1e-9)
        assert r["buy_ceiling"] == pytest.approx(anchor * 1.05, abs=1e-9)
    assert r["is_overpriced"] is (anchor is not None and 100.0 > anchor * 1.05)


def test_overpriced_is_strict(spark):
    df = spark.createDataFrame(
        [(115.5, 110.0), (115.51, 110.0), (200.0, None)], "price double, bond_value double"
    ).withColumns({
        "premium": F.lit(1.0), "coupons": F.array().cast("array<struct<year:int,rate:double>>"),
        "start_ts": F.lit(None).cast("timestamp_ntz"), "as_of": F.lit(None).cast("timestamp_ntz"),
        "redeem_price": F.lit(None).cast("double"), "expire_ts": F.lit(None).cast("timestamp_ntz"),
    })
    assert [r["is_overpriced"] for r in with_valuation(df).collect()] == [False, True, False]
