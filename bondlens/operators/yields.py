"""Yearly yields of bonds that are bought at the day's price and held to maturity."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from bondlens.functions.clauses import payments

# Columns of the terms that payments are made from; enriched rows must keep them.
PAYMENT_COLUMNS = ("coupons", "start_ts", "as_of", "redeem_price")
HALVINGS = 80


def solve_yields(price: np.ndarray, waits: np.ndarray, amounts: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each bond the y at which its payments, each over (1 + y) to the power of its wait, sum to the price.

    waits and amounts hold all bonds' payments in a row; ``first`` tells where
    each bond's begin. The sum falls as y rises, so the interval that must hold
    ln(1 + y) is halved until it can't get smaller. NaN where no y fits.
    """
    bond = np.repeat(np.arange(len(first)), np.diff([*first, len(waits)]))
    total = lambda values: np.bincount(bond, values, minlength=len(first))
    at_once, later = total(np.where(waits > 0, 0, amounts)), total(np.where(waits > 0, amounts, 0))
    dated = np.where((waits > 0) & (amounts > 0), waits, np.inf)
    soonest = np.minimum.reduceat(np.append(dated, np.inf), first)  # the last bonds may have no payments
    with np.errstate(invalid="ignore", divide="ignore", over="ignore"):
        reach = np.log(later / (price - at_once)) / soonest
        low, high = np.minimum(reach, 0), np.maximum(reach, 0)
        for _ in range(HALVINGS):
            middle = (low + high) / 2
            worth_more = total(amounts * np.exp(-waits * middle[bond])) > price
            low, high = np.where(worth_more, middle, low), np.where(worth_more, high, middle)
        return np.where(np.isfinite(reach), np.expm1((low + high) / 2), np.nan)


@F.pandas_udf(DoubleType())
def _yield(price: pd.Series, waits: pd.Series, amounts: pd.Series) -> pd.Series:
    if not len(price):
        return pd.Series(dtype="float64")
    first = np.cumsum([0, *waits.map(len)])[:-1]
    found = solve_yields(price.to_numpy(), np.concatenate(waits.to_numpy()), np.concatenate(amounts.to_numpy()), first)
    return pd.Series(found).astype(object).where(np.isfinite(found), None)


def maturity_yields(universe: DataFrame) -> DataFrame:
    """Yield of each tradable bond whose payments are known from its clauses; null once it has matured.

    universe: enriched rows with PAYMENT_COLUMNS. Calls, conversion and taxes
    are ignored, so the yield is negative exactly when the price is above the anchor.
    """
    due = payments(F.col("coupons"), F.col("start_ts"), F.col("as_of"), F.col("redeem_price"), F.col("expire_ts"))
    rows = universe.where("anchor_source = 'clause'").withColumn("due", F.when(F.col("years_left") > 0, due))
    none = F.array().cast("array<double>")
    found = _yield("price", F.coalesce("due.wait", none), F.coalesce("due.amount", none))
    return rows.select(
        "snapshot_date", "segment", "code", "price", "anchor", "years_left", F.when(F.col("years_left") > 0, found).alias("maturity_yield")
    )
