"""Lenient readers for the feed's text fields.

The feeds send numbers and dates as text: dashes, empty strings, 'NaN',
full-width digits and padded codes all occur. These functions turn such
text into typed columns without ever raising, so a bad cell becomes NULL
instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space for trimming: ASCII white space plus every Unicode separator
# (U+3000 ideographic space included).
WS = r"[\s\p{Z}]"

# The same white space as explicit characters: tab, line feed, vertical tab,
# form feed, carriage return, then the Unicode space, line and paragraph
# separators (U+0020, U+00A0, U+1680, U+2000 to U+200A, U+2028, U+2029,
# U+202F, U+205F, U+3000).
WS_CHARS = (
    "\t\n\x0b\x0c\r"
    "\u0020\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Characters a plain decimal may contain.
DECIMAL_CHARS = "0123456789.+-"

# Full-width digits and point, and their ASCII equivalents.
FULL_WIDTH = "０１２３４５６７８９．"
ASCII_DIGITS = "0123456789."

# A plain decimal: optional sign, digits with an optional fraction, or a bare fraction.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
UNSIGNED_DECIMAL = r"^([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space, tabs and U+3000 included."""
    return F.btrim(_col(c), F.lit(WS_CHARS))


def fold_digits(c: Column | str) -> Column:
    """Fold full-width digits and point to ASCII."""
    return F.translate(_col(c), FULL_WIDTH, ASCII_DIGITS)


def decimal_or_null(text: Column, pattern: str = PLAIN_DECIMAL) -> Column:
    """Cast text that is a plain decimal to double; anything else is NULL."""
    return F.when(text.rlike(pattern), text.try_cast("double"))


def to_double(c: Column | str) -> Column:
    """Read feed text as a number.

    Trims white space, folds full-width digits, then accepts only a plain
    decimal such as '12', '-3.5' or '.5'. '-', '', 'NaN', infinities,
    '1.1.0' and '1d' all give NULL.

    Text made only of digits, points and signs is a plain decimal exactly
    when the numeric cast accepts it, so a character test replaces a
    regular expression on this hot path. Most feed values are already plain
    ASCII and take the first branch; only the rest are trimmed and folded.
    """
    raw = _col(c)
    t = fold_digits(strip_ws(raw))
    return (
        F.when(F.translate(raw, DECIMAL_CHARS, "") == F.lit(""), raw.try_cast("double"))
        .when(F.translate(t, DECIMAL_CHARS, "") == F.lit(""), t.try_cast("double"))
    )


def pad_code(c: Column | str) -> Column:
    """Bond code: trimmed, left-padded with zeros to six characters, never truncated."""
    s = strip_ws(_col(c).cast("string"))
    return F.when(F.length(s) < 6, F.lpad(s, 6, "0")).otherwise(s)


def to_ts(c: Column | str) -> Column:
    """Read 'YYYY-MM-DD', 'YYYY-MM-DD HH:MM:SS' or 'YYYYMMDD' as timestamp_ntz.

    Any other text, or an impossible calendar date, gives NULL.
    """
    s = _col(c)
    full = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})( ([0-9]{2}):([0-9]{2}):([0-9]{2}))?$"
    compact = r"^([0-9]{4})([0-9]{2})([0-9]{2})$"

    def part(pattern: str, idx: int) -> Column:
        return F.regexp_extract(s, pattern, idx).try_cast("int")

    def hms(idx: int) -> Column:
        return F.coalesce(F.nullif(F.regexp_extract(s, full, idx), F.lit("")).try_cast("int"), F.lit(0))

    dashed = F.try_make_timestamp_ntz(
        part(full, 1), part(full, 2), part(full, 3), hms(5), hms(6), hms(7)
    )
    plain = F.try_make_timestamp_ntz(
        part(compact, 1), part(compact, 2), part(compact, 3), F.lit(0), F.lit(0), F.lit(0)
    )
    return (
        F.when(s.rlike(full), dashed)
        .when(s.rlike(compact), plain)
        .otherwise(F.lit(None).cast("timestamp_ntz"))
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from start to end, floored, as a long."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return F.floor(micros / F.lit(1_000_000))


def years_left(expire_ts: Column | str, as_of: Column | str) -> Column:
    """Whole days from as_of to expiry, floored, over 365.25; negative after expiry."""
    days = F.floor(F.timestamp_diff("SECOND", _col(as_of), _col(expire_ts)) / F.lit(86400))
    return days.cast("double") / F.lit(365.25)


def round2(c: Column | str) -> Column:
    """Round to two decimals, halves to even, as rint(x * 100) / 100."""
    return F.rint(_col(c) * F.lit(100.0)) / F.lit(100.0)


def date_key(c: Column | str) -> Column:
    """A date as its 'YYYYMMDD' key."""
    return F.date_format(_col(c), "yyyyMMdd")


def parse_date_key(c: Column | str) -> Column:
    """'YYYYMMDD' text as a date; anything that is not a real calendar date is NULL."""
    s = _col(c)
    return F.when(
        s.rlike(r"^[0-9]{8}$"),
        F.try_make_timestamp_ntz(
            F.substring(s, 1, 4).cast("int"),
            F.substring(s, 5, 2).cast("int"),
            F.substring(s, 7, 2).cast("int"),
            F.lit(0), F.lit(0), F.lit(0),
        ).cast("date"),
    )
