"""Intermediate tables on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biblink.session import new_state_dir

#: Rows of a few numbers that every executor can hold (some 20 MB).
BROADCAST_ROWS = 500_000


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written below the shared checkpoint folder and read back.

    A lost executor then repeats no earlier step, and the planner knows the table's true size.
    """
    path = new_state_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sized(df: DataFrame) -> DataFrame:
    """A stored table of a few short columns, marked for a broadcast if its counted rows are few enough."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df
