"""A training mix whose sources hold given shares of the text, by Poisson repetition."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from biblink.llm.common import fresh_name, stored


@F.pandas_udf(ArrayType(DoubleType()))
def _poisson_steps(rates: pd.Series) -> pd.Series:
    """Cumulative Poisson probabilities P(count <= 0), P(count <= 1), ... of each mean."""
    def steps(rate: float) -> np.ndarray:
        k = np.arange(int(rate + 12 * rate ** 0.5) + 40)
        log_factorial = np.concatenate([[0.0], np.cumsum(np.log(k[1:]))])
        return np.cumsum(np.exp(k * np.log(rate) - rate - log_factorial)) if rate > 0 else np.ones(1)
    return rates.map(steps)


def repetition_rates(docs: DataFrame, weights: Mapping[str | None, float] | None = None, temperature: float = 0.5,
                     source_column: str = "source", text_column: str = "text") -> DataFrame:
    """``source``, its ``text_bytes``, ``target_share`` and mean repetition ``rate``.

    The rates keep the corpus's total size.  Without ``weights``, a source's
    weight is its size to the power ``temperature``: 1 keeps the natural mix, 0
    gives all sources equal shares.  A source without a weight gets rate 0.
    """
    sizes = (docs.groupBy(F.col(source_column).cast("string").alias("source"))
             .agg(F.sum(F.coalesce(F.octet_length(text_column), F.lit(0)).cast("double")).alias("text_bytes")))
    if weights is None:
        weighed = sizes.withColumn("weight", F.pow("text_bytes", F.lit(temperature)))
    else:
        given = docs.sparkSession.createDataFrame([(k, float(v)) for k, v in weights.items()], "name string, weight double")
        weighed = (sizes.join(given, sizes["source"].eqNullSafe(given["name"]), "left").drop("name")
                   .fillna({"weight": 0.0}))
        weighed = weighed.withColumn("weight", F.when(F.col("text_bytes") > 0, F.col("weight")).otherwise(0.0))
    weighed = stored(weighed, "source-sizes")
    totals = weighed.agg(F.sum("text_bytes").alias("bytes"), F.sum("weight").alias("weight")).first()
    share = F.col("weight") / F.lit(totals["weight"] or 1.0)
    return weighed.select(
        "source", "text_bytes", share.alias("target_share"),
        F.when(F.col("text_bytes") > 0, share * F.lit(totals["bytes"]) / F.col("text_bytes")).otherwise(1.0).alias("rate"))


def mix_sources(docs: DataFrame, weights: Mapping[str | None, float] | None = None, temperature: float = 0.5,
                seed: int = 0, id_column: str = "doc_id", source_column: str = "source", text_column: str = "text",
                copy_column: str | None = None) -> DataFrame:
    """``docs`` repeated so that each source holds its target share of the text, in random order.

    A document's count is drawn from a Poisson distribution whose mean is its
    source's repetition rate: a hash of the seed and the document's id gives a
    number between 0 and 1, and the count is where the cumulative probabilities
    pass it.  Counts therefore depend on nothing but seed, id and rate, and a
    repeated task draws the same ones.  Rows go to partitions, and stand in
    them, by a hash of seed, id and copy number.

    The columns are those of ``docs``; ``copy_column`` adds the copy number
    (from 1).  A null source is a source of its own; a source without text
    keeps one copy a document on average; rows with equal ids get equal counts.
    """
    steps, copy = fresh_name(docs.columns, "steps"), copy_column or fresh_name(docs.columns, "copy")
    rates = stored(repetition_rates(docs, weights, temperature, source_column, text_column)
                   .select(F.col("source").alias(fresh_name(docs.columns, "rated")), _poisson_steps("rate").alias(steps)),
                   "source-rates")
    # 53 bits of the hash, as a number in [0, 1).
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit("count"), F.col(id_column)), 11) / F.lit(float(1 << 53))
    # The rates have been written, so their true size decides between a broadcast and a shuffled join.
    counted = docs.join(rates, docs[source_column].cast("string").eqNullSafe(rates[rates.columns[0]]))
    count = F.size(F.filter(F.col(steps), lambda p: p <= chance))
    copies = (counted.withColumn(steps, count).where(F.col(steps) > 0)
              .withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(steps)))))
    place = F.xxhash64(F.lit(seed), F.lit("place"), F.col(id_column), F.col(copy))
    mixed = copies.repartition(place).sortWithinPartitions(place)
    return mixed.select(*[docs_column for docs_column in docs.columns], *([copy] if copy_column else []))
