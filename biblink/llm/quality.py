"""Quality rules for documents, weighed by how their host's documents do on the same rules.

Everything here is a built-in column function or a DataFrame operation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biblink.llm.common import WORD_GAP, let, stored

#: Words in a window whose repetition counts; a power of two.
WINDOW = 8
#: A host is trusted when its estimated failure rate is below this share of the corpus's.
TRUSTED_SHARE = 0.5

def _words(text: Column) -> Column:
    return F.filter(F.split(text, WORD_GAP), lambda w: w != "")


def _repeat_words(words: Column) -> Column:
    """How many words lie in a window of words that occurs twice or more."""

    def covered(starts: Column) -> Column:
        # Sorted starts of repeated windows: each covers the words up to the next start, at most a window.
        follows = F.slice(starts, 2, F.size(starts))
        return F.aggregate(F.zip_with(starts, follows, lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW))),
                           F.lit(0), lambda total, n: total + n)

    def repeated(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(ranked: Column) -> Column:
            twin = F.transform(ranked, lambda w, j: F.when(
                (F.get(ranked, j - 1)["h"] == w["h"]) | (F.get(ranked, j + 1)["h"] == w["h"]), w["i"]))
            return F.sort_array(F.filter(twin, lambda i: i.isNotNull()))

        return let(let(placed, starts), covered)

    # Hashes of 1, 2, 4 and then 8 words, each made of two of the hashes before.
    def joined(hashes: Column, span: int) -> Column:
        return let(hashes, lambda half: F.transform(half, lambda h, i: F.xxhash64(h, F.get(half, i + span))))

    windows, span = F.transform(words, lambda w: F.xxhash64(w)), 1
    while span < WINDOW:
        windows, span = joined(windows, span), 2 * span
    windows = F.slice(windows, 1, F.size(words) - WINDOW + 1)
    return (F.when(F.size(words) <= WINDOW, 0)
            .otherwise(let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(repeated(w)))))


def measure_documents(docs: DataFrame, into: str = "rules", text_column: str = "text") -> DataFrame:
    """``docs`` with the struct column ``into``: what the rules look at.

    ``n_words``; ``word_chars``, the characters in them; ``n_symbols``, the
    characters of ``#*$%&|<>``; ``n_lines``; ``n_dup_lines``, lines with a word
    that equal an earlier line; ``n_repeat_words``, the words in 8-word windows
    that occur twice or more in the text, their first occurrence included.
    A null text counts as an empty one.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))

    def of_words(words: Column) -> Column:
        return F.struct(F.size(words).cast("bigint").alias("n_words"),
                        F.length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
                        _repeat_words(words).cast("bigint").alias("n_repeat_words"))

    def of_lines(lines: Column) -> Column:
        filled = F.filter(lines, lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
        return F.struct(F.size(lines).cast("bigint").alias("n_lines"),
                        let(filled, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"))

    symbols = F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("bigint")
    return docs.withColumn(into, let(let(_words(text), of_words), lambda w: let(
        let(F.split(text, "\n"), of_lines), lambda lines: F.struct(
            w["n_words"].alias("n_words"), w["word_chars"].alias("word_chars"), symbols.alias("n_symbols"),
            lines["n_lines"].alias("n_lines"), lines["n_dup_lines"].alias("n_dup_lines"),
            w["n_repeat_words"].alias("n_repeat_words")))))


def host_rates(judged: DataFrame, host: Column, failed: Column) -> DataFrame:
    """``host``, ``rate``, its share of failed documents drawn towards the corpus's, and ``corpus_rate``.

    The prior is a beta distribution fitted to the hosts by moments: the less
    hosts differ beyond chance, the more weight it has, so a host of few
    documents is judged mostly by the corpus and a large one by its own.
    """
    hosts = stored(judged.groupBy(host.alias("host")).agg(
        F.count("*").alias("n"), F.count(F.when(failed, 1)).alias("fails")), "host-failures")
    found = hosts.agg(F.sum("n").alias("n"), F.sum("fails").alias("fails"), F.count("*").alias("hosts"),
                      F.sum(F.pow("n", F.lit(2))).alias("squares"),
                      F.sum(F.pow("fails", F.lit(2)) / F.col("n")).alias("spread")).first()
    n, fails = found["n"] or 0, found["fails"] or 0
    mean = (fails + 0.5) / (n + 1)
    share = 0.0
    if found["hosts"] > 1:
        # Spread between hosts, less what binomial chance explains, as a share of the largest possible.
        between = found["spread"] - n * mean * mean - (found["hosts"] - 1) * mean * (1 - mean)
        share = between / ((n - found["squares"] / n) * mean * (1 - mean))
    weight = 1 / min(max(share, 1e-6), 0.5) - 1
    return hosts.select("host", ((F.col("fails") + F.lit(weight * mean)) / (F.col("n") + F.lit(weight))).alias("rate"),
                        F.lit(mean).alias("corpus_rate"))


def judge_documents(measured: DataFrame, rules: str = "rules", host_column: str = "source") -> DataFrame:
    """The rows of :func:`measure_documents`, with ``base_failed`` and ``kept`` added to the struct ``rules``.

    A document fails outright (``base_failed``) with under 20 words, or with
    over 30 % of its words in repeated 8-word windows.  Others break a rule when
    they have a symbol for every 10 words, when over 30 % of the lines are
    repeats, or when words have under 2.5 or over 15 characters on average.
    Failures of either kind are counted by host.  A host whose estimated rate
    is under ``TRUSTED_SHARE`` of the corpus's is trusted: there a breach alone is let pass;
    elsewhere it rejects the document.  A document without a breach is kept.

    A null text is an empty one and fails; documents with a null host share a
    host; repeated rows are judged alike.
    """
    measured = stored(measured, "rule-measures")
    r = F.col(rules)
    base_failed = (r["n_words"] < 20) | (100 * r["n_repeat_words"] > 30 * r["n_words"])
    breach = ((10 * r["n_symbols"] > r["n_words"]) | ((r["n_dup_lines"] >= 3) & (10 * r["n_dup_lines"] > 3 * r["n_lines"]))
              | (2 * r["word_chars"] < 5 * r["n_words"]) | (r["word_chars"] > 15 * r["n_words"]))
    host = F.col(host_column).cast("string")
    rates = stored(host_rates(measured, host, base_failed | breach), "host-rates")
    # The rates have been written, so their true size decides between a broadcast and a shuffled join.
    judged = measured.join(rates, host.eqNullSafe(rates["host"]), "left")
    kept = ~base_failed & (~breach | (rates["rate"] < TRUSTED_SHARE * rates["corpus_rate"]))
    added = r.withField("base_failed", base_failed).withField("kept", kept)
    return judged.select(*[measured[c] for c in measured.columns if c != rules], added.alias(rules))
