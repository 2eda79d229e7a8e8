"""Convertible bond screening on Spark.

The package turns raw quote and bond-terms scrapes into a daily screen:
typed rows, a snapshot chosen per run date, clause-based valuation, a ranked
candidate list, a redemption watch list, a market summary with a valuation
regime and a stay-out signal, and a first-write-wins daily history.

Every transform is a function from DataFrames to a DataFrame, so one plan
covers one day or years of run dates and the same code runs under
Structured Streaming.
"""

from bondlens.params import Params

__all__ = ["Params"]
