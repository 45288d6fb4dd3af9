"""Column expressions shared by the operators (all JVM-side built-ins)."""

from vitrine.functions.convert import (
    parse_amount,
    parse_int,
    parse_wall_time,
    wall_time_date,
)
from vitrine.functions.text import (
    char_length,
    digits_only,
    remove_blanks,
    strip,
)

__all__ = [
    "char_length",
    "digits_only",
    "parse_amount",
    "parse_int",
    "parse_wall_time",
    "remove_blanks",
    "strip",
    "wall_time_date",
]
