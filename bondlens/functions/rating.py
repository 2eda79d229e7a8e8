"""Credit rating rank on the 19-step scale."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from bondlens.functions.parsing import strip_ws
from bondlens.params import RATING_SCALE


def rating_rank(rating: Column) -> Column:
    """Rank 1 (C) to 19 (AAA) of a stripped rating, looked up case-sensitively.

    Suffixed ratings such as 'AAsti', lower case, '--', empty or NULL give NULL.
    """
    scale = F.create_map(
        *chain.from_iterable((F.lit(r), F.lit(i + 1)) for i, r in enumerate(RATING_SCALE))
    )
    return F.try_element_at(scale, strip_ws(rating))
