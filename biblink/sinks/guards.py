"""Checks that keep a job from destroying its own input or storing a key twice."""

from __future__ import annotations

import os
from urllib.parse import urlparse

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _norm(path: str) -> str:
    parsed = urlparse(path)
    if parsed.scheme in ("", "file"):
        return os.path.normpath(os.path.abspath(parsed.path if parsed.scheme else path))
    return path.rstrip("/")


def _within(child: str, parent: str) -> bool:
    return child == parent or child.startswith(parent.rstrip("/") + "/")


def refuse_input_location(df: DataFrame, path: str) -> None:
    """Raise if writing to ``path`` could touch a file that ``df`` reads.

    Refused: the path is an input file, a folder holding one (the folder of
    a multi-file table included), or a path inside an input.  A new path
    beside an input file is allowed.  The check runs before any data is
    written.
    """
    target = _norm(path)
    for f in df.inputFiles():
        src = _norm(f)
        # A part file belongs to a table folder; nothing may be written inside that folder.
        table_dir = os.path.dirname(src) if os.path.basename(src).startswith("part-") else src
        if _within(src, target) or _within(target, table_dir):
            raise ValueError(f"refusing to write to {path}: the job reads {f}")


def write_new_table(df: DataFrame, path: str, fmt: str = "parquet",
                    partition_by: list[str] | None = None) -> None:
    """Write ``df`` to a location that must not exist yet and that the job does not read."""
    refuse_input_location(df, path)
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def require_unique_key(df: DataFrame, key: list[str], what: str = "table") -> DataFrame:
    """Return ``df`` with a check that fails the job if a key occurs twice.

    The check is a grouped count on the key joined back to the rows, so it
    runs inside the same job as the write: a duplicate aborts the job before
    its output is committed.
    """
    dup = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    msg = F.concat(F.lit(f"key occurs twice in {what}: "),
                   F.concat_ws("/", *[F.col(k).cast("string") for k in key]))
    checked = dup.select(*key, F.when(F.col("_n") > 1, F.raise_error(msg)).alias("_chk"))
    out = df.join(checked, key, "left")
    return out.filter(F.col("_chk").isNull()).select(*df.columns)
