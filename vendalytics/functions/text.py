"""Text clean-up expressions.

Python's ``str.strip`` removes Unicode white space, including the
non-breaking space; Spark's ``trim`` removes only blanks. The patterns below
use Java's ``(?U)`` flag so that ``\\s`` means Unicode white space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (the White_Space property, as Java's (?U)\s): tab, line
# feed, vertical tab, form feed, carriage return, space, next line, no-break
# space, ogham space mark, en quad through hair space, line separator,
# paragraph separator, narrow no-break space, medium mathematical space,
# ideographic space.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
# ASCII words of letters only or of other characters only, with single blanks between them.
PLAIN_LABEL_PATTERN = r"^([A-Za-z]+|[!-@\[-`{-~]+)( ([A-Za-z]+|[!-@\[-`{-~]+))*+\z"
# Inner runs of Unicode white space.
INNER_WS_PATTERN = r"(?U)\s+"
# A maximal run of letters, or a maximal run of anything else.
LETTER_RUN_PATTERN = r"(\p{L}+|[^\p{L}]+)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Strip leading and trailing Unicode white space; empty text stays empty.

    ``btrim`` looks every character up in the set of white space, so it is only
    called for texts that may have some to strip.
    """
    text = _col(c)
    stripped = _starts_visibly(text) & _starts_visibly(F.substring(text, -1, 1))
    return F.when(stripped, text).otherwise(F.btrim(text, F.lit(WHITESPACE_CHARS)))


def _starts_visibly(text: Column) -> Column:
    """True for a text whose first character is an ASCII one other than white space and control characters."""
    return (text >= "!") & (text < "\x7f")


def collapse_ws(c: Column | str) -> Column:
    """Replace each inner run of white space by one blank."""
    return F.regexp_replace(_col(c), INNER_WS_PATTERN, " ")


def title_case(c: Column | str) -> Column:
    """Python-style title case: in every run of letters the first is upper, the rest lower.

    ``initcap`` only capitalises after blanks (``t-shirt`` stays ``T-shirt``);
    splitting into letter / non-letter runs and capitalising each run gives
    ``T-Shirt`` and ``Men'S`` like ``str.title``.
    """
    runs = F.regexp_extract_all(F.lower(_col(c)), F.lit(LETTER_RUN_PATTERN), 1)
    return F.array_join(F.transform(runs, lambda x: F.initcap(x)), "")


def normalize_label(c: Column | str) -> Column:
    """Trim, collapse inner white space and title-case a category-like label.

    Most labels are plain words, for which ``initcap`` gives the same at a fraction of the cost.
    """
    text = _col(c)
    return F.when(text.rlike(PLAIN_LABEL_PATTERN), F.initcap(text)).otherwise(title_case(collapse_ws(trim_ws(text))))
