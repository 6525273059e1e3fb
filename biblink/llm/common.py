"""Small helpers shared by the corpus operations."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biblink.session import new_state_dir

#: Characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD_GAP = r"[\x20\x09-\x0D]+"

#: Rows of ids that every executor can hold (some 20 MB).
BROADCAST_ROWS = 500_000


def fresh_name(taken: Iterable[str], base: str) -> str:
    """``base`` with underscores added until it equals no taken name (in any case)."""
    lowered = {t.lower() for t in taken}
    while base.lower() in lowered:
        base += "_"
    return base


def stored(df: DataFrame, job: str, compression: str = "snappy") -> DataFrame:
    """``df`` written to a new folder under the shared checkpoint folder and read back.

    Cuts the lineage, so a lost executor repeats no earlier work, and gives the
    planner the true size of the table.
    """
    path = new_state_dir(df.sparkSession, job)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Steps:
    """Stored tables of one job, each removed once the tables made from it are stored.

    Only folders that this object has created are ever removed.
    """

    def __init__(self) -> None:
        self._folders: dict[str, tuple[DataFrame, str]] = {}

    def store(self, df: DataFrame, name: str) -> DataFrame:
        path = new_state_dir(df.sparkSession, name)
        df.write.parquet(path)
        self._folders[name] = df, path
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def remove(self, *names: str) -> None:
        """Remove tables that no later step reads; all, if none is named."""
        for name in names or tuple(self._folders):
            df, path = self._folders.pop(name)
            context = df.sparkSession.sparkContext
            folder = context._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


def sized(df: DataFrame) -> DataFrame:
    """A stored table of a few columns, marked for a broadcast if its counted rows are few enough.

    Beyond ``BROADCAST_ROWS`` the planner joins it by a shuffle.
    """
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]
