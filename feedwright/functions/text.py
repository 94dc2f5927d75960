"""Text expressions: trimming, match keys, header-name normalisation, percentages.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of a cell: the Unicode White_Space property
# plus the information separators U+001C to U+001F (the set Python's str.strip
# removes).  Spark's own trim() only removes U+0020.
WHITESPACE = (
    "\t\n\x0b\x0c\r"                      # U+0009 to U+000D
    "\x1c\x1d\x1e\x1f"                    # U+001C to U+001F
    " \x85\xa0\u1680"                    # U+0020, U+0085, U+00A0, U+1680
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"  # U+2000 to U+200A
    "\u2028\u2029\u202f\u205f\u3000"      # U+2028, U+2029, U+202F, U+205F, U+3000
)


def _col(c: str | Column) -> Column:
    return F.col(quote_name(c)) if isinstance(c, str) else c


def as_text(c: str | Column) -> Column:
    """The cell as text, with a missing value read as the empty string."""
    return F.coalesce(_col(c).cast("string"), F.lit(""))


def computed_once(c: str | Column) -> Column:
    """The column's value, for use once per select, which later filters and columns reuse.

    The optimiser copies a costly expression into every filter that uses its
    result; it does not look behind an exploded array of one element.
    """
    return F.explode(F.array(_col(c)))


def strip(c: str | Column) -> Column:
    """Remove leading and trailing Unicode whitespace; null stays null."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def colour_key(c: str | Column) -> Column:
    """Match key of a colour: text with null as "", stripped, lower-cased."""
    return F.lower(strip(as_text(c)))


def pct(part: str | Column, whole: str | Column) -> Column:
    """part / whole * 100 rounded to 2 places, ties to even; null when whole is 0.

    The value times 100 is rounded to an integer with rint and divided by 100,
    which is how NumPy rounds (Spark's round() rounds half up instead).
    """
    ratio = F.try_divide(_col(part).cast("double"), _col(whole).cast("double"))
    return F.rint(ratio * 100 * 100) / 100


_NON_ALNUM = re.compile(r"[^a-z0-9]")


def name_norm(name: str) -> str:
    """Header-name normal form: lower-case, then keep only a-z and 0-9."""
    return _NON_ALNUM.sub("", name.lower()) if isinstance(name, str) else ""


def name_norm_col(c: str | Column) -> Column:
    """name_norm as a column expression, for header names held as data."""
    return F.regexp_replace(F.lower(_col(c)), "[^a-z0-9]", "")


def quote_name(name: str | Column) -> str | Column:
    """Back-quote a column name so dots, spaces and backticks are literal."""
    if not isinstance(name, str):
        return name
    return "`" + name.replace("`", "``") + "`"
