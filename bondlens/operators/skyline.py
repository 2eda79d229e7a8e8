"""Bonds that no other bond beats on every count at once."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COLUMNS = ("snapshot_date", "segment", "code", "price", "premium", "years_left")


def unbeaten(costs: np.ndarray) -> np.ndarray:
    """Positions of the rows that no other row beats: one as low in every column and lower in one.

    The first row in sorted order is never beaten. It and its equals stay, and
    all that it beats go before the next one is looked at.
    """
    left, kept = np.lexsort(costs.T[::-1]), []
    while len(left):
        best = costs[left[0]]
        no_better = (costs[left] >= best).all(1)
        equal = (costs[left] == best).all(1)
        kept.append(left[equal])
        left = left[~no_better]
    return np.concatenate([*kept, np.empty(0, dtype=np.int64)])


def _unbeaten_rows(rows: pd.DataFrame) -> pd.DataFrame:
    return rows.iloc[unbeaten(np.column_stack([rows["price"], rows["premium"], -rows["years_left"]]))]


def undominated_bonds(universe: DataFrame) -> DataFrame:
    """Bonds of each run date that no other beats on price, premium and years left together.

    Lower prices and premiums and more years are better; bonds that lack one of
    the three don't take part, and equal rows stay together. What is beaten within
    the board of its own segment goes first, so few rows of a date meet in the end.
    """
    known = [F.col(c).isNotNull() & ~F.isnan(c) for c in ("price", "premium", "years_left")]
    rows = universe.where(known[0] & known[1] & known[2]).select(*COLUMNS)
    few = rows.groupBy("snapshot_date", "segment").applyInPandas(_unbeaten_rows, rows.schema)
    return few.groupBy("snapshot_date").applyInPandas(_unbeaten_rows, rows.schema)
