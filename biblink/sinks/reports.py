"""Result sinks: rows rendered as text report lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biblink.sinks.guards import refuse_input_location


def format_lines(df: DataFrame, columns: list[str] | None = None, sep: str = "\t") -> DataFrame:
    """Render each row as one text line (columns joined by ``sep``, null as empty)."""
    cols = columns or df.columns
    parts: list[Column] = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols]
    return df.select(*cols, F.concat_ws(sep, *parts).alias("line"))


def write_report_lines(df: DataFrame, path: str, order: str | list[str | Column] | None = None,
                       line_col: str = "line") -> None:
    """Write the ``line`` column as text, in ``order``.

    The rows are range-partitioned and sorted on the order key, so the part
    files, read in name order, give the lines in order; no task holds more
    than its own range.
    """
    refuse_input_location(df, path)
    out = df
    if order:
        keys = [order] if isinstance(order, str) else order
        out = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    out.select(line_col).write.mode("errorifexists").text(path)
