"""Text helpers with the exact semantics the loads need."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by ``strip``: ASCII and Unicode white space, including
# tabs and no-break spaces (the spreadsheet export pads cells with both).
_WS = r"[\s\u001c-\u001f\u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_STRIP_PATTERN = rf"^{_WS}+|{_WS}+$"


def strip(c: Column) -> Column:
    """Remove leading and trailing white space; null stays null."""
    return F.regexp_replace(c, _STRIP_PATTERN, "")


def remove_blanks(c: Column) -> Column:
    """Remove every U+0020 blank (tabs and other spaces are kept)."""
    return F.replace(c, F.lit(" "), F.lit(""))


def digits_only(c: Column) -> Column:
    """Keep the characters 0-9 in order."""
    return F.regexp_replace(c, r"[^0-9]", "")


def char_length(c: Column) -> Column:
    """Length in characters (code points), not bytes."""
    return F.char_length(c)
