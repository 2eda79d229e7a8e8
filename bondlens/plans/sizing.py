"""Plans that follow the measured size of a table: broadcast join sides and numbers of tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The largest number of rows a side may have to be broadcast. Sides that
# reach this limit are joined by shuffling both sides on the join keys.
MAX_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """The frame marked for broadcast when it has fewer than max_rows rows, else unchanged.

    Counting stops as soon as the limit is reached, so the check costs at
    most max_rows rows of a frame that is expected to be small (it is
    derived from the run calendar and the scrape log, not from quote rows).
    """
    n = df.limit(max_rows).count()
    return F.broadcast(df) if n < max_rows else df


# Rows that one task gets when a table is dealt by a key.
ROWS_PER_TASK = 250_000


def tasks_for(rows: int, df: DataFrame) -> int:
    """Tasks to deal so many rows to, so that a task's share doesn't grow with the table.

    The session's number of shuffle partitions is the least.
    """
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_TASK))
