"""Value cleaning: percentile bands, text shares, missing-value codes.

All functions return native Spark column expressions, so they run inside
whole-stage code generation with no Python in the data path.  Each reads its
text once: nested tests that repeat their argument make generated methods so
long that the JVM leaves them uncompiled.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code the card company uses for "no value" in numeric fields.
MISSING_CODE = -999999.9

# Plain decimal text: optional sign, digits with an optional fraction.
DECIMAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
TRIMMED_DECIMAL = rf"^\s*({DECIMAL})\s*\z"

# Band texts that mean the bottom tenth of merchants (midpoint 95).
BOTTOM_BAND_MARKERS = ("90%초과", "하위 10%")
# Suffix meaning "at most n percent" (midpoint n / 2), as in "1_10%이하".
AT_MOST_SUFFIX = "이하"
# What follows the first "_" of a band text without its "%": "a-b" or "n이하".  A number may end in a line break.
LINE_END = r"(?:\r\n|[\r\n])?"
BAND_PATTERN = rf"^[^_]*_(?!-[^-]*-)({DECIMAL}){LINE_END}(?:-(?!-)({DECIMAL}){LINE_END}|{AT_MOST_SUFFIX})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def is_blank(c: Column | str) -> Column:
    """True for text that is empty or white space only."""
    return _col(c).rlike(r"^\s*$")


def parse_decimal(c: Column | str) -> Column:
    """Text to double after trimming; anything that is not a plain decimal is null."""
    return F.regexp_extract(_col(c), TRIMMED_DECIMAL, 1).try_cast("double")


def null_missing_code(c: Column | str) -> Column:
    """Replace the missing-value code -999999.9 with null."""
    return F.nullif(_col(c), F.lit(MISSING_CODE))


def parse_share(c: Column | str) -> Column:
    """A customer-share text to a percentage; junk and the missing code are null."""
    return null_missing_code(parse_decimal(c))


def is_missing_code_text(c: Column | str) -> Column:
    """True when text, once trimmed, reads as the missing-value code."""
    return F.when(_col(c).isNotNull(), F.coalesce(parse_decimal(c) == F.lit(MISSING_CODE), F.lit(False)))


def band_midpoint(c: Column | str) -> Column:
    """Percentile band text to the midpoint of the band, in percent.

    ``1_10%이하`` -> 5, ``2_10-25%`` -> 17.5, ... ``6_90%초과`` and ``하위 10%`` -> 95.
    Null or empty -> null.  Text holding both ``_`` and ``%`` is decoded from
    the part after the first ``_`` without ``%``: ``a-b`` -> (a+b)/2 and
    ``n이하`` -> n/2; anything else, bare numbers included, -> null.
    A lower midpoint is a higher rank (5 = top tenth).
    """
    x = _col(c)
    plain = F.replace(x, F.lit("%"), F.lit(""))
    low, high = (F.regexp_extract(plain, BAND_PATTERN, group).try_cast("double") for group in (1, 2))
    bottom = F.lit(False)
    for marker in BOTTOM_BAND_MARKERS:
        bottom = bottom | x.contains(marker)
    return F.when(bottom, F.lit(95.0)).when(x.contains("%"), (low + F.coalesce(high, F.lit(0.0))) / 2.0)


def round9(c: Column | str) -> Column:
    """Round to 9 decimals before a threshold test, so that engines summing a
    rolling frame in different orders still land on the same side of a band edge."""
    return F.round(_col(c), 9)
