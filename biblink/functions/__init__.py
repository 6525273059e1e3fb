"""Column expressions shared by the jobs; all run inside the JVM."""

from biblink.functions.columns import (
    AREA_ORDER,
    AREA_VENUES,
    UNKNOWN_AREA,
    area_of,
    decade_of,
    four_digit_year,
    nonempty_names,
    team_size,
    title_words,
)

__all__ = [
    "AREA_ORDER",
    "AREA_VENUES",
    "UNKNOWN_AREA",
    "area_of",
    "decade_of",
    "four_digit_year",
    "nonempty_names",
    "team_size",
    "title_words",
]
