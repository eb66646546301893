"""Number and date parsing of raw text cells, null on anything unusable.

ANSI mode is on by default in Spark 4, so every conversion goes through a
``try_*`` function. ``try_cast`` alone is too lenient for numbers (``'5d'``
reads as 5.0, ``'inf'`` as infinity), so a value must first match the plain
decimal pattern.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vendalytics.functions.text import trim_ws

# Optional sign, digits with at most one point, optional exponent.
PLAIN_NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

# Short numbers without sign or exponent, as most cells hold them: neither negative nor infinite.
SHORT_NUMBER_PATTERN = r"^\d{1,18}(\.\d{0,18})?\z"

# Accepted order-date spellings, tried in this order (Java pattern letters;
# month names are English and matched case-insensitively).
DATE_FORMATS = (
    "yyyy-MM-dd",
    "yyyy-MM-dd HH:mm:ss",
    "yyyy/M/d",
    "M/d/yyyy",
    "d-MMM-yyyy",
    "MMM d, yyyy",
)

# Full ISO dates and times, which a cast reads as the first two formats do, at less cost.
ISO_DATE_PATTERN = r"^[1-9]\d{3}-\d\d-\d\d( \d\d:\d\d:\d\d)?\z"

# For each format, a pattern every text it can parse matches (a loose superset).
# Parsing is only tried on matching text: a failed parse is far more expensive
# than a regular-expression test, and most cells of most columns are not dates.
DATE_SHAPES = (
    r"^\d{4,9}-\d{1,2}-\d{1,2}$",
    r"^\d{4,9}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}$",
    r"^\d{4,9}/\d{1,2}/\d{1,2}$",
    r"^\d{1,2}/\d{1,2}/\d{4,9}$",
    r"^\d{1,2}-\p{L}+-\d{4,9}$",
    r"^\p{L}+ \d{1,2}, \d{4,9}$",
)

# Any of the shapes above: one test per cell before trying individual formats.
ANY_DATE_SHAPE = "|".join(f"({shape})" for shape in DATE_SHAPES)

# Lower-cased, trimmed spellings of a boolean cell.
BOOLEAN_WORDS = ("true", "false")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_plain_number(c: Column | str) -> Column:
    """True when the trimmed text is a plain decimal number."""
    return trim_ws(c).rlike(PLAIN_NUMBER_PATTERN)


def parse_number(c: Column | str) -> Column:
    """Trimmed plain decimal text as a double, else null (also for overflow to infinity)."""
    return _short_number_or(c, _any_number(c))


def parse_non_negative(c: Column | str) -> Column:
    """Like :func:`parse_number`, but null for negative numbers too."""
    number = _any_number(c)
    return _short_number_or(c, F.when(number >= 0, number))


def _short_number_or(c: Column | str, other: Column) -> Column:
    text = _col(c)
    return F.when(text.rlike(SHORT_NUMBER_PATTERN), text.try_cast("double")).otherwise(other)


def _any_number(c: Column | str) -> Column:
    t = trim_ws(c)
    v = F.when(t.rlike(PLAIN_NUMBER_PATTERN), t.try_cast("double"))
    return F.when(~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))), v)


EPOCH_NTZ = "1970-01-01 00:00:00"


def parse_date(c: Column | str) -> Column:
    """Trimmed text in one of DATE_FORMATS as a zone-less timestamp, else null.

    The text is parsed with an explicit +0000 offset and the zone-less value
    rebuilt from epoch microseconds, so the session time zone (and its
    daylight-saving gaps) never changes the wall-clock value.
    """
    t = trim_ws(c)
    stamped = F.concat(t, F.lit(" +0000"))
    parsed = F.coalesce(
        *[
            F.when(t.rlike(shape), F.try_to_timestamp(stamped, F.lit(fmt + " Z")))
            for fmt, shape in zip(DATE_FORMATS, DATE_SHAPES)
        ]
    )
    parsed = F.when(t.rlike(ANY_DATE_SHAPE), parsed)
    rebuilt = F.timestamp_add("MICROSECOND", F.unix_micros(parsed), F.lit(EPOCH_NTZ).cast("timestamp_ntz"))
    text = _col(c)
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("timestamp_ntz")).otherwise(rebuilt)


def is_boolean_text(c: Column | str) -> Column:
    """True when the trimmed, lower-cased text is true or false."""
    return F.lower(trim_ws(c)).isin(*BOOLEAN_WORDS)
