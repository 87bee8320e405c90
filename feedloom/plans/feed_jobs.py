"""Batch jobs over the trade feed (``trade_lines``): decoding, quality, means, series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.trade_json import decode_trades
from feedloom.operators import feed_trades as ft
from feedloom.sources import tables


def trades_from_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed line decoded into a trade, or rejected with a reason."""
    decoded = decode_trades(tables.trade_lines(spark, tables_dir))
    return decoded.select(
        "line_id", "accepted", "symbol", "direction", "quantity", "price", "exchange", "timestamp", "reason"
    )


def trade_feed_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Received, accepted and rejected lines per 10-second batch and feed."""
    return ft.feed_quality(tables.trade_lines(spark, tables_dir))


def avg_price_by_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact mean price of all accepted feed trades per symbol."""
    return ft.avg_price_by_symbol(ft.accepted(tables.trade_lines(spark, tables_dir)))


def avg_by_symbol_direction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact mean price and quantity per symbol and direction over accepted feed trades."""
    return ft.avg_by_symbol_direction(ft.accepted(tables.trade_lines(spark, tables_dir)))


def running_avg_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each accepted feed trade, its symbol's mean price so far."""
    return ft.running_avg_price(ft.accepted(tables.trade_lines(spark, tables_dir)))


def trade_daily_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted feed trades as one daily series per symbol (mean, with min, max, count)."""
    return ft.daily_series(ft.accepted(tables.trade_lines(spark, tables_dir)))


def trade_id_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New time-based ids for accepted feed trades that carry none."""
    lines = tables.trade_lines(spark, tables_dir)
    return ft.assigned_ids(lines, tables.trade_table(spark, tables_dir))


def trade_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted feed trades numbered per symbol in arrival order (batch form of the history stream)."""
    numbered = ft.history_numbers(ft.accepted(tables.trade_lines(spark, tables_dir)))
    return numbered.select(
        "line_id", "symbol", "direction", "quantity", "price", "exchange", "timestamp", "seq_in_symbol"
    )


def trade_feeds_union_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded trades of feed 1 and feed 2 concatenated, duplicates kept (batch form)."""
    lines = tables.trade_lines(spark, tables_dir)
    cols = ["line_id", "feed", "symbol", "direction", "quantity", "price", "exchange", "timestamp"]
    one = ft.accepted(lines.where(F.col("feed") == 1)).select(*cols)
    two = ft.accepted(lines.where(F.col("feed") == 2)).select(*cols)
    return one.unionByName(two)
