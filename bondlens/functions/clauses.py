"""Redemption price and coupon schedule read out of prospectus clause text.

All extraction is done with native regular-expression and higher-order
array functions, so it runs inside the JVM over whole terms tables.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bondlens.functions.parsing import UNSIGNED_DECIMAL, WS, decimal_or_null, fold_digits, years_left
from bondlens.params import YEAR_NUMERALS

# Maturity redemption price: "到期赎回价[为] N 元".
REDEEM_YUAN = rf"到期赎回价为?{WS}*([0-9.]+){WS}*元"
# Redemption at a percentage of face value: "面值的 N %".
REDEEM_PCT = rf"面值的{WS}*([0-9.]+){WS}*%"
# One coupon: "第K年 N %", K a Chinese numeral one to nine.
COUPON = rf"第([{YEAR_NUMERALS}])年{WS}*([0-9.]+){WS}*%"

COUPON_TYPE = "array<struct<year:int,rate:double>>"


def _first_number(text: Column, pattern: str) -> Column:
    """Number of the first match of pattern in text; NULL if no match or not a valid decimal."""
    return decimal_or_null(F.regexp_extract(text, pattern, 1), UNSIGNED_DECIMAL)


def redemption_price(coupon_text: Column, redeem_text: Column) -> Column:
    """Maturity redemption price per 100 face.

    First candidate that yields a number wins: the yuan wording in the coupon
    clause, the yuan wording in the redemption clause, then the percentage of
    face in the redemption clause (face is 100, so the percentage is the price).
    """
    ct = fold_digits(coupon_text)
    rt = fold_digits(redeem_text)
    return F.coalesce(
        _first_number(ct, REDEEM_YUAN),
        _first_number(rt, REDEEM_YUAN),
        _first_number(rt, REDEEM_PCT),
    )


def coupon_schedule(coupon_text: Column) -> Column:
    """Every coupon in the clause as (year, rate), sorted by year then rate.

    Repeated pairs are kept; an occurrence whose number is not a valid
    decimal is dropped. Missing text gives an empty array.
    """
    text = fold_digits(coupon_text)
    numerals = F.regexp_extract_all(text, F.lit(COUPON), 1)
    numbers = F.regexp_extract_all(text, F.lit(COUPON), 2)
    pairs = F.arrays_zip(numerals.alias("k"), numbers.alias("v"))
    entries = F.transform(
        pairs,
        lambda p: F.struct(
            F.instr(F.lit(YEAR_NUMERALS), p["k"]).cast("int").alias("year"),
            (decimal_or_null(p["v"], UNSIGNED_DECIMAL) / F.lit(100.0)).alias("rate"),
        ),
    )
    valid = F.filter(entries, lambda e: e["rate"].isNotNull())
    return F.coalesce(F.array_sort(valid), F.array().cast(COUPON_TYPE))


def _coupon_date(coupon: Column, start_ts: Column) -> Column:
    return start_ts + F.make_ym_interval(coupon["year"] - F.lit(1), F.lit(0))


def due_coupons(coupons: Column, start_ts: Column, as_of: Column) -> Column:
    """The coupons still to be paid before the redemption, which includes the last one."""
    return F.filter(coupons, lambda e: (e["year"] < F.size(coupons)) & (_coupon_date(e, start_ts) > as_of))


def payments(coupons: Column, start_ts: Column, as_of: Column, redeem_price: Column, expire_ts: Column) -> Column:
    """What a bond still pays per 100 face, as (years from as_of, amount), the redemption last."""
    coming = F.transform(due_coupons(coupons, start_ts, as_of), lambda e: F.struct(
        years_left(_coupon_date(e, start_ts), as_of).alias("wait"), (e["rate"] * F.lit(100.0)).alias("amount")))
    return F.concat(coming, F.array(F.struct(years_left(expire_ts, as_of).alias("wait"), redeem_price.alias("amount"))))


def remaining_coupons(coupons: Column, start_ts: Column, as_of: Column) -> Column:
    """Coupons still to be paid, in yuan per 100 face, summed in schedule order.

    Counts entries whose year is below the number of entries (the last one is
    part of the redemption price) and whose year start, start_ts plus
    (year - 1) calendar years, is strictly after as_of. NULL without coupons
    or without a start date.
    """
    due = due_coupons(coupons, start_ts, as_of)
    total = F.aggregate(due, F.lit(0.0), lambda acc, e: acc + e["rate"] * F.lit(100.0))
    return F.when((F.size(coupons) > 0) & start_ts.isNotNull(), total)
