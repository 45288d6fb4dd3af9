"""Conversions from the order API's loose JSON values to warehouse types.

Page bodies are parsed with every leaf read as text, so one odd value never
invalidates its page.  These expressions turn that text into typed values and
yield null, never an error, for anything that does not convert.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal with '.' as separator, or the scientific form in which the
# JSON reader renders numbers from 10 million on or below a thousandth (for
# example 1.23456789E7); no other exponents are amounts.
AMOUNT_TEXT = r"\A-?([0-9]+(\.[0-9]+)?|[1-9]\.[0-9]+E([7-9]|[1-9][0-9]+|-[4-9]|-[1-9][0-9]+))\z"
INT_TEXT = r"\A-?[0-9]+\z"
# Largest absolute value of DECIMAL(10,2).
MAX_AMOUNT = "99999999.99"
# Layout of the API's wall-clock times, with the zone appended before parsing.
WALL_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS] VV"


def parse_amount(raw: Column) -> Column:
    """Text or JSON number -> DECIMAL(10,2), rounded half-up; else null."""
    rounded = F.round(raw.try_cast("decimal(38,18)"), 2)
    in_range = F.abs(rounded) <= F.lit(MAX_AMOUNT).cast("decimal(10,2)")
    return F.when(raw.rlike(AMOUNT_TEXT) & in_range, rounded.cast("decimal(10,2)"))


def parse_int(raw: Column) -> Column:
    """JSON integer or integer text within INT range -> INT; else null."""
    return F.when(raw.rlike(INT_TEXT), raw.try_cast("int"))


def parse_wall_time(raw: Column, source_tz: str = "UTC") -> Column:
    """'YYYY-MM-DD HH:MM:SS[.ffffff]' as a wall time in ``source_tz``.

    The zone is appended to the text, so the instant does not depend on the
    session time zone.
    """
    return F.try_to_timestamp(
        F.concat(raw, F.lit(" " + source_tz)), F.lit(WALL_TIME_FORMAT)
    )


def wall_time_date(raw: Column) -> Column:
    """Calendar date of a wall-time text that parses; null otherwise."""
    return F.when(
        parse_wall_time(raw).isNotNull(), F.to_date(F.substring(raw, 1, 10))
    )
