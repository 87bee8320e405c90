"""Word counts over the phrase feeds.

Counting is always "tokenise, then one aggregation": the two feeds are merged
by a conditional sum rather than by joining two aggregated sides, which needs
a single shuffle and gives the same numbers as counting the union.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.functions.text import batch_id, tokens
from feedloom.operators.ordered import next_in_group, running_totals


def with_batch(lines: DataFrame) -> DataFrame:
    return lines.withColumn("batch_id", batch_id("received_at"))


def tokenize(lines: DataFrame) -> DataFrame:
    """One row per token: ``line_id``, 1-based ``pos`` and ``token``."""
    return lines.select("line_id", F.posexplode(tokens("value")).alias("pos", "token")).select(
        "line_id", (F.col("pos") + 1).cast("int").alias("pos"), "token"
    )


def words(lines: DataFrame) -> DataFrame:
    """``batch_id``, ``feed`` and ``word`` for every token of every line."""
    return with_batch(lines).select("batch_id", "feed", F.explode(tokens("value")).alias("word"))


def word_counts(lines: DataFrame) -> DataFrame:
    """Occurrences of each word per (batch, feed)."""
    return words(lines).groupBy("batch_id", "feed", "word").agg(F.count(F.lit(1)).alias("n"))


def merged_counts(lines: DataFrame) -> DataFrame:
    """Per (batch, word): counts of feed 1 and feed 2 side by side, and their sum."""
    return (
        words(lines)
        .groupBy("batch_id", "word")
        .agg(
            F.count(F.when(F.col("feed") == 1, 1)).alias("n_feed1"),
            F.count(F.when(F.col("feed") == 2, 1)).alias("n_feed2"),
            F.count(F.lit(1)).alias("n"),
        )
    )


def batch_counts(lines: DataFrame) -> DataFrame:
    """Per (batch, word): occurrences over both feeds."""
    return words(lines).groupBy("batch_id", "word").agg(F.count(F.lit(1)).alias("n"))


def running_word_totals(counts: DataFrame) -> DataFrame:
    """From per-(batch, word) counts ``n``: cumulative ``total`` of each word up to each batch."""
    out = running_totals(counts, ["word"], ["batch_id"], {"total": F.col("n")})
    return out.select("batch_id", "word", "total")


def word_total_snapshots(lines: DataFrame) -> DataFrame:
    """For every batch with lines, the running total of every word seen so far.

    Each (word, batch) total holds until the word's next batch; it is repeated
    for every batch with lines in between, found by the batches' dense index.
    The next batch of a word is found with ``next_in_group``, so a word present
    in every batch is still spread over many tasks.
    """
    with_b = with_batch(lines)
    batches = with_b.select("batch_id").distinct()
    indexed = running_totals(batches, [], ["batch_id"], {"_idx": F.lit(1).cast("bigint")})
    totals = running_word_totals(batch_counts(lines))
    totals = totals.join(indexed, "batch_id")
    last_idx = indexed.agg(F.max("_idx")).first()[0] or 0
    spans = next_in_group(totals, ["word"], "_idx", "_next").withColumn(
        "_until", F.coalesce(F.col("_next") - 1, F.lit(last_idx))
    )
    expanded = spans.select("word", "total", F.explode(F.sequence("_idx", "_until")).alias("_idx"))
    return expanded.join(indexed.select("batch_id", "_idx"), "_idx").select("batch_id", "word", "total")


def top_words(lines: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words: ``rank``, ``word``, ``total``.

    Ordered by total descending, then word by code points.  Spark keeps a
    partial top-k per task, so only k rows per task reach the final ranking.
    """
    totals = words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("total"))
    top = totals.orderBy(F.col("total").desc(), F.col("word").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("total").desc(), F.col("word").asc()))
    return top.select(rank.cast("int").alias("rank"), "word", "total")


def approx_top_words(lines: DataFrame, k: int = 100, max_items_tracked: int = 10000) -> DataFrame:
    """Approximate top-k words from a mergeable frequent-items sketch.

    ``approx_top_k`` keeps a frequent-items sketch of ``max_items_tracked``
    counters per task (memory bounded whatever the vocabulary), merges the
    sketches in Spark's partial aggregation, and estimates each listed word's
    count with an error of a few parts in ``max_items_tracked`` of all tokens
    (below 0.001 for the default).  Twice ``k`` candidates are drawn so that the
    final order by estimate, then word, is decided among enough words.
    """
    candidates = min(max_items_tracked, max(2 * k, k + 10))
    toks = lines.select(F.explode(tokens("value")).alias("word"))
    sketch = toks.agg(F.expr(f"approx_top_k(word, {candidates}, {max_items_tracked})").alias("top"))
    listed = sketch.select(F.inline("top")).select(F.col("item").alias("word"), F.col("count").alias("est_total"))
    top = listed.orderBy(F.col("est_total").desc(), F.col("word").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("est_total").desc(), F.col("word").asc()))
    return top.select(rank.cast("int").alias("rank"), "word", F.col("est_total").cast("bigint").alias("est_total"))
