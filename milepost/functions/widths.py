"""Checks that a text value fits a fixed-width code page 1252 column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 27 characters that code page 1252 stores in bytes 0x80..0x9F, in byte
# order: euro sign, low quotes, florin, dagger signs, circumflex, per mille,
# S caron, angle quotes, OE, Z caron, curly quotes, bullet, dashes, tilde,
# trade mark, s caron, oe, z caron and Y diaeresis. Bytes 0x00..0x7F and
# 0xA0..0xFF hold the code points of the same number.
CP1252_HIGH_CHARACTERS = (
    "€‚ƒ„…†‡ˆ‰Š‹ŒŽ"
    "‘’“”•–—˜™š›œžŸ"
)

# The bytes 0x80..0x9F that hold those characters, in the same order; the
# other five bytes of that range are unassigned in code page 1252.
CP1252_HIGH_BYTES = bytes([0x80, *range(0x82, 0x8D), 0x8E, *range(0x91, 0x9D), 0x9E, 0x9F])

_CP1252_ONLY = "^[\\x{00}-\\x{7F}\\x{A0}-\\x{FF}" + CP1252_HIGH_CHARACTERS + "]*\\z"


def cp1252_storable(c: Column) -> Column:
    """True when every character of c exists in code page 1252 (NULL stays NULL)."""
    return c.rlike(_CP1252_ONLY)


def decode_cp1252(latin1_text: Column) -> Column:
    """Turn text read as ISO-8859-1 into the code page 1252 reading of the same bytes.

    The two code pages agree except in bytes 0x80..0x9F, which ISO-8859-1
    reads as control characters; this maps those to their 1252 characters.
    """
    return F.translate(latin1_text, CP1252_HIGH_BYTES.decode("latin-1"), CP1252_HIGH_CHARACTERS)


def too_wide(c: Column, width: int) -> Column:
    """True when c holds more than width characters."""
    return F.length(c) > F.lit(width)
