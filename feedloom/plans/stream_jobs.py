"""The streaming jobs run as replays over the stored feed tables.

Each job reads its feed table as a stream, processes everything available,
stops, and returns the table it wrote.  Output and checkpoint folders are
fresh folders under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedloom.plans import word_jobs
from feedloom.session import table_path, work_path
from feedloom.sources import tables
from feedloom.sources.feeds import replay_parallelism
from feedloom.streaming import trade_streams, word_streams


# Reference SQL (DuckDB dialect) for the final tables of the replayed streams.
FEED_LINE_LANDING_SQL = """
SELECT line_id, feed, received_at, CAST(floor(epoch_us(received_at) / 10000000) AS BIGINT) AS batch_id, value
FROM trade_lines
"""

STREAM_MICRO_BATCHES_SQL = """
SELECT batch_id, make_timestamp(batch_id * 10000000) AS batch_start,
       count(*) FILTER (WHERE feed = 1) AS n_feed1, count(*) FILTER (WHERE feed = 2) AS n_feed2,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM (SELECT *, CAST(floor(epoch_us(received_at) / 10000000) AS BIGINT) AS batch_id FROM trade_lines)
GROUP BY batch_id
"""

STREAM_WORD_COUNTS_SQL = f"""
SELECT batch_id, word, n FROM ({word_jobs.WORD_COUNTS_MERGED_SQL})
"""

STREAM_WORD_TOTALS_SQL = word_jobs.RUNNING_WORD_TOTALS_SQL

STREAM_WORD_RANKING_SQL = f"""
SELECT word, total, row_number() OVER (ORDER BY total DESC, word) AS rank FROM (
  SELECT word, count(*) AS total FROM ({word_jobs.TOKENS_SQL}) GROUP BY word)
"""


def _feed(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, int | None]:
    """A stored feed's location and the parallelism to replay it with."""
    path = table_path(tables_dir, name)
    return path, replay_parallelism(spark, path)


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    root = work_path(spark, name)
    return f"{root}/out", f"{root}/checkpoint"


def feed_line_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw trade lines of both feeds landed once each, tagged with their batch."""
    out, chk = _folders(spark, "feed_line_landing")
    path, spread = _feed(spark, tables_dir, "trade_lines")
    return trade_streams.land_lines(spark, path, out, chk, parallelism=spread)


def stream_micro_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and extent of every 10-second arrival batch of the trade feeds."""
    out, chk = _folders(spark, "stream_micro_batches")
    path, spread = _feed(spark, tables_dir, "trade_lines")
    return trade_streams.micro_batches(spark, path, out, chk, parallelism=spread)


def trade_feeds_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded trades of both feeds merged into one stream, duplicates kept."""
    out, chk = _folders(spark, "trade_feeds_union")
    path, spread = _feed(spark, tables_dir, "trade_lines")
    return trade_streams.feeds_union(spark, path, out, chk, parallelism=spread)


def trade_stream_running_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per accepted trade, its symbol's running mean price, from the stream."""
    out, chk = _folders(spark, "trade_stream_running_mean")
    path, spread = _feed(spark, tables_dir, "trade_lines")
    return trade_streams.running_mean(spark, path, out, chk, parallelism=spread)


def stream_trade_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History table of accepted trades numbered per symbol, from the stream."""
    out, chk = _folders(spark, "stream_trade_history")
    path, spread = _feed(spark, tables_dir, "trade_lines")
    return trade_streams.trade_history(spark, path, out, chk, parallelism=spread)


def stream_trade_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute price bars per symbol by the trades' own time, from the stream."""
    out, chk = _folders(spark, "stream_trade_bars")
    path, spread = _feed(spark, tables_dir, "trade_lines")
    return trade_streams.trade_bars(spark, path, out, chk, parallelism=spread).select(
        "symbol", "minute", "open", "high", "low", "close", "volume", "n_trades"
    )


def stream_avg_by_symbol_direction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final running means per symbol and direction, from the stream."""
    out, chk = _folders(spark, "stream_avg_by_symbol_direction")
    path, spread = _feed(spark, tables_dir, "trade_lines")
    return trade_streams.means_by_symbol_direction(spark, path, out, chk, parallelism=spread)


def stream_trade_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trade table after continuously upserting the accepted feed trades."""
    out, chk = _folders(spark, "stream_trade_ingest")
    base = tables.trade_table(spark, tables_dir)
    path, spread = _feed(spark, tables_dir, "trade_lines")
    return trade_streams.ingest(spark, path, base, out, chk, parallelism=spread)


def stream_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged word counts per 10-second batch, from the phrase stream."""
    out, chk = _folders(spark, "stream_word_counts")
    path, spread = _feed(spark, tables_dir, "phrase_lines")
    return word_streams.word_counts(spark, path, out, chk, parallelism=spread)


def stream_word_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running word totals for the words of each batch, from the phrase stream."""
    out, chk = _folders(spark, "stream_word_totals")
    path, spread = _feed(spark, tables_dir, "phrase_lines")
    return word_streams.word_totals(spark, path, out, chk, parallelism=spread)


def stream_word_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final complete word ranking, from the phrase stream."""
    out, chk = _folders(spark, "stream_word_ranking")
    path, spread = _feed(spark, tables_dir, "phrase_lines")
    return word_streams.word_ranking(spark, path, out, chk, parallelism=spread)


def stream_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """At most 10 merged word counts of each batch."""
    out, chk = _folders(spark, "stream_preview")
    path, spread = _feed(spark, tables_dir, "phrase_lines")
    counts = word_streams.word_counts(spark, path, out, chk, parallelism=spread)
    return word_streams.preview(counts, 10)
