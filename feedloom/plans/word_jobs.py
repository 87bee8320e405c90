"""Batch jobs over the phrase feed (``phrase_lines``): tokens, counts, totals, rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedloom.operators import words as w
from feedloom.sources import tables

# Reference SQL (DuckDB dialect).  Tokens: split at every single space, empty
# tokens kept; batch: floor(epoch microseconds / 10 seconds).
TOKENS_SQL = """
SELECT line_id, feed, CAST(floor(epoch_us(received_at) / 10000000) AS BIGINT) AS batch_id,
       unnest(string_split(value, ' ')) AS word
FROM phrase_lines
"""

TOKENIZE_SQL = """
SELECT line_id, CAST(pos AS INTEGER) AS pos, token FROM (
  SELECT line_id, generate_subscripts(string_split(value, ' '), 1) AS pos,
         unnest(string_split(value, ' ')) AS token
  FROM phrase_lines)
"""

WORD_COUNTS_SQL = f"""
SELECT batch_id, feed, word, count(*) AS n FROM ({TOKENS_SQL}) GROUP BY batch_id, feed, word
"""

WORD_COUNTS_MERGED_SQL = f"""
SELECT batch_id, word,
       count(*) FILTER (WHERE feed = 1) AS n_feed1,
       count(*) FILTER (WHERE feed = 2) AS n_feed2,
       count(*) AS n
FROM ({TOKENS_SQL}) GROUP BY batch_id, word
"""

RUNNING_WORD_TOTALS_SQL = f"""
SELECT batch_id, word, CAST(sum(n) OVER (PARTITION BY word ORDER BY batch_id) AS BIGINT) AS total
FROM (SELECT batch_id, word, count(*) AS n FROM ({TOKENS_SQL}) GROUP BY batch_id, word)
"""

WORD_RANKING_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total DESC, word) AS INTEGER) AS rank, word, total FROM (
  SELECT word, count(*) AS total FROM ({TOKENS_SQL}) GROUP BY word
) ORDER BY total DESC, word LIMIT 100
"""


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token of every phrase line with its position."""
    return w.tokenize(tables.phrase_lines(spark, tables_dir))


def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each word per feed and 10-second batch."""
    return w.word_counts(tables.phrase_lines(spark, tables_dir))


def word_counts_merged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch and word: feed 1 and feed 2 counts side by side and added."""
    return w.merged_counts(tables.phrase_lines(spark, tables_dir))


def running_word_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch, the cumulative count of each word present in it."""
    return w.running_word_totals(w.batch_counts(tables.phrase_lines(spark, tables_dir)))


def word_total_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch with lines, the running total of every word seen so far."""
    return w.word_total_snapshots(tables.phrase_lines(spark, tables_dir))


def word_ranking(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The k most frequent words over the whole phrase feed."""
    return w.top_words(tables.phrase_lines(spark, tables_dir), k)


def approx_word_ranking_topk(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """Approximate top-k words from bounded per-task summaries."""
    return w.approx_top_words(tables.phrase_lines(spark, tables_dir), k)
