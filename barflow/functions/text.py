"""Normalization of user-entered names and symbols."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# All characters with the Unicode White_Space property. Spark's default trim only removes U+0020.
WHITESPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace from ``text``."""
    return F.btrim(text, F.lit(WHITESPACE))


def normalize_symbol(raw_symbol: Column | str) -> Column:
    """Trim and uppercase a symbol to match its stored form, returning null if it is blank."""
    return F.nullif(F.upper(strip(raw_symbol)), F.lit(""))
