"""Line deduplication: passages of three or more lines stay where they first occur.

Every run of three consecutive lines is hashed. A window that occurs more than
once anywhere in the corpus is kept at its first place, by document id and
position, and its later places are marked. A text of one or two lines is one
window as a whole, so it goes if an earlier text is the same. Marked windows overlap where a long
passage repeats, so the lines they cover are merged before they are removed.

Everything is a DataFrame expression. Only hashes are shuffled to find the
windows; a window that most documents share is counted in every task first.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bondlens.llm.arrays import unused_name

WINDOW = 3


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with the value worked out once even if ``use`` has it inside a loop."""
    return F.transform(F.array(value), use)[0]


def _windows(text: str) -> Column:
    """Position and hash of each window that has a line with more than white space; a shorter text is one window."""
    spoken_at_all = F.trim(F.col(text), F.lit(" \t\r\n")) != ""
    whole = F.array(F.struct(F.lit(0).alias("line"), F.xxhash64(text).alias("window")))

    def each(lines: Column) -> Column:
        last = F.size(lines) - WINDOW
        starts = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
        spoken = F.filter(starts, lambda i: F.trim(F.concat(*(lines[i + k] for k in range(WINDOW))), F.lit(" \t\r")) != "")
        found = F.transform(
            spoken, lambda i: F.struct(i.alias("line"), F.xxhash64(*(lines[i + k] for k in range(WINDOW))).alias("window"))
        )
        return F.when((last < 0) & spoken_at_all, whole).otherwise(found)

    return _with(F.split(text, "\n", -1), each)


def dedup_lines(docs: DataFrame, text: str = "text", order: str = "doc_id") -> DataFrame:
    """Remove the later occurrences of repeated three-line windows from every text.

    Adds ``n_lines`` and ``n_removed``; columns of these names are replaced. A
    text of fewer than three lines is emptied if an earlier text is the same;
    one or two lines that repeat inside longer texts stay. Null and empty texts
    stay as they are (0 lines for null). Windows of nothing but white space don't count. Of
    documents with one id, the order of the text's hash decides; rows that
    repeat both id and text are one document and keep the same lines.
    """
    columns = [c for c in docs.columns if c.lower() not in ("n_lines", "n_removed")]
    key = F.struct(F.col(order).alias("id"), F.xxhash64(text).alias("text"))
    places = docs.select(key.alias("doc"), F.explode(_windows(text)).alias("at")).select("doc", "at.line", "at.window")
    place = F.struct("doc", "line")
    first = places.groupBy("window").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last")
    later = places.join(first.select("window", "first"), "window").where(place != F.col("first"))
    marks, doc = unused_name(docs, "marks"), unused_name(docs, "doc")
    marked = later.groupBy(F.col("doc").alias(doc)).agg(F.collect_set("line").alias(marks))

    lines = F.split(text, "\n", -1)
    covered = F.flatten(F.transform(marks, lambda i: F.sequence(i, i + (WINDOW - 1))))
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), covered)
    shorter = _with(lines, lambda ls: F.array_join(F.transform(left, lambda i: ls[i]), "\n"))
    joined = docs.select(*[F.col(f"`{c}`") for c in columns], key.alias(doc)).join(marked, doc, "left")
    hit = F.col(marks).isNotNull()
    counted = [
        F.when(F.col(text).isNull(), 0).otherwise(F.size(lines)).cast("long").alias("n_lines"),
        F.when(hit, F.size(lines) - F.size(left)).otherwise(0).cast("long").alias("n_removed"),
    ]
    return joined.select(
        *[F.when(hit, shorter).otherwise(F.col(text)).alias(text) if c == text else F.col(f"`{c}`") for c in columns], *counted
    )
