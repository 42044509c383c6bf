"""Text normalisation for series names, units and sources."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode space separators (general category Zs): U+0020, U+00A0, U+1680,
# U+2000 to U+200A, U+202F, U+205F and U+3000. Tabs and other controls are not in Zs.
ZS_CHARACTERS = ("\u0020\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
                 "\u2008\u2009\u200a\u202f\u205f\u3000")


def trim_zs(col: Column | str) -> Column:
    """Remove Unicode space separators from both ends; inner spaces and tabs stay.

    A character-set trim, not a regular expression, so it stays in generated code.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(ZS_CHARACTERS))


def strip_upper(col: Column | str) -> Column:
    """Remove any white space at both ends and upper-case, for matching near-miss codes."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.regexp_replace(c, r"^[\s\p{Zs}]+|[\s\p{Zs}]+$", ""))
