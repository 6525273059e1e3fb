"""Author lists stored as JSON-like text, turned back into arrays.

Some collections keep an author list as a string such as
``[ "Bob, Jr." , "Ann"]``.  ``from_json`` with an ``array<string>`` schema
restores it exactly: names keep their commas, quotes, spaces and repeats,
and '' names survive.  A bracketed list of unquoted names (``[Ann, Bob]``)
falls back to splitting on commas.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_author_list(text: Column | str) -> Column:
    """``array<string>`` from JSON array text; null stays null and ``[ ]`` gives []."""
    text = F.col(text) if isinstance(text, str) else text
    parsed = F.from_json(text, "array<string>")
    inner = F.regexp_replace(F.regexp_replace(text, r"\A\s*\[", ""), r"\]\s*\z", "")
    unquoted = F.filter(F.transform(F.split(inner, ","), lambda x: F.trim(x)), lambda x: x != F.lit(""))
    return F.when(text.isNull(), F.lit(None).cast("array<string>")).when(
        parsed.isNotNull(), parsed).otherwise(unquoted)
