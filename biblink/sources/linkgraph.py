"""Adjacency-list and titles files.

An adjacency line is ``SRC: DST DST ...``.  Parsing is pure column work:
``substring_index`` splits at the first colon and ``split`` on white space
tokenises the targets.  A malformed line raises an error that names the
line; nothing is dropped silently.  The check is folded into ``src`` itself,
which every consumer reads, so column pruning can never skip it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_INT = r"\A[+-]?[0-9]+\z"


def _checked_src(line: Column, line_no: Column) -> Column:
    head = F.substring_index(line, ":", 1)
    src_text = F.regexp_replace(head, r"\A\s+|\s+\z", "")
    bad_colon = ~line.contains(":")
    bad_src = ~src_text.rlike(_INT) | src_text.try_cast("bigint").isNull()
    msg = F.concat(F.lit("malformed links line "), line_no.cast("string"), F.lit(": "),
                   F.when(bad_colon, F.lit("no colon")).otherwise(F.lit("source is not an integer")),
                   F.lit(" in '"), F.substring(line, 1, 200), F.lit("'"))
    return F.when(bad_colon | bad_src, F.raise_error(msg).cast("bigint")).otherwise(
        src_text.try_cast("bigint"))


def _target_tokens(line: Column) -> Column:
    rest = line.substr(F.instr(line, ":") + 1, F.lit(1 << 30))
    return F.filter(F.split(rest, r"\s+"), lambda t: t != F.lit(""))


def _checked_targets(tokens: Column, line_no: Column) -> Column:
    def one(t: Column) -> Column:
        bad = ~t.rlike(_INT) | t.try_cast("bigint").isNull()
        msg = F.concat(F.lit("malformed links line "), line_no.cast("string"),
                       F.lit(": target '"), t, F.lit("' is not an integer"))
        return F.when(bad, F.raise_error(msg).cast("bigint")).otherwise(t.try_cast("bigint"))
    return F.transform(tokens, one)


def parse_lines(link_lines: DataFrame) -> DataFrame:
    """One row per line: ``line_no, src, dsts`` (targets in text order, repeats kept)."""
    line, no = F.col("line"), F.col("line_no")
    return link_lines.select(
        "line_no", _checked_src(line, no).alias("src"),
        _checked_targets(_target_tokens(line), no).alias("dsts"))


def link_occurrences(link_lines: DataFrame) -> DataFrame:
    """One row per target occurrence: ``src, dst`` (repeats and self-links kept)."""
    return parse_lines(link_lines).select("src", F.explode("dsts").alias("dst"))


def merged_adjacency(link_lines: DataFrame) -> DataFrame:
    """One row per source: ``src, dsts, n_lines``; the lines of a source concatenated in line order."""
    per_line = parse_lines(link_lines)
    grouped = per_line.groupBy("src").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "dsts"))).alias("_lines"),
        F.count(F.lit(1)).cast("int").alias("n_lines"))
    return grouped.select("src", F.flatten(F.transform("_lines", lambda x: x["dsts"])).alias("dsts"),
                          "n_lines")


def read_adjacency_text(spark: SparkSession, path: str) -> DataFrame:
    """Read an adjacency-list text file (or folder) into ``line_no, line`` rows."""
    return number_lines(spark, path).select(F.col("id").alias("line_no"), F.col("title").alias("line"))


def number_lines(spark: SparkSession, path: str | list[str], separator: str | None = None) -> DataFrame:
    """Read text files and number their lines 1, 2, ... in file order, with no gaps.

    Files are ordered by path and split into blocks that are read in
    parallel.  Each row carries its file, block start and a monotonically
    increasing id (increasing within a block).  A small per-block table of
    row counts gets a running sum, which gives every block its first line
    number.  No step orders all rows in one task.  Returns ``id, title`` (the
    line text as is).  ``separator`` ends a line instead of the usual line ends.
    """
    df = spark.read.text(path, lineSep=separator).select(
        F.col("value").alias("title"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mono"))
    blocks = df.groupBy("_file", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    w = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    joined = df.join(offsets.select("_file", "_block", "_first", "_offset"), ["_file", "_block"])
    return joined.select(
        (F.col("_offset") + F.col("_mono") - F.col("_first") + 1).cast("bigint").alias("id"),
        "title")
