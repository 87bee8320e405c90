"""One-minute price bars by the trades' own time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.trade_fields import uuid_time
from feedloom.schemas import TRADE_KEY


def with_trade_time(trades: DataFrame) -> DataFrame:
    """Add ``trade_time``: the time inside the trade's id, or its arrival if it has none."""
    return trades.withColumn("trade_time", F.coalesce(uuid_time("timestamp"), "received_at"))


def last_versions(trades: DataFrame) -> DataFrame:
    """One row for each trade: lines with equal keys are one trade, with the values that arrived last.

    A line without an id is a trade of its own.
    """
    alone = F.when(F.col("timestamp").isNull(), F.col("line_id"))
    last = trades.groupBy(*TRADE_KEY, alone.alias("_alone")).agg(F.max_by(F.struct(*trades.columns), F.struct("received_at", "line_id")).alias("_row"))
    return last.select("_row.*")


def minute_bars(trades: DataFrame) -> DataFrame:
    """Bars per symbol and UTC minute: open, high, low, close, volume and number of trades.

    Takes one row for each trade with ``trade_time``, ``line_id``, ``quantity`` and ``price_double``.
    """
    micros = F.unix_micros("trade_time")
    minute = F.timestamp_micros(micros - F.pmod(micros, F.lit(60_000_000)))
    order = F.struct("trade_time", "line_id")
    return trades.groupBy("symbol", minute.alias("minute")).agg(
        F.min_by("price_double", order).alias("open"),
        F.max("price_double").alias("high"),
        F.min("price_double").alias("low"),
        F.max_by("price_double", order).alias("close"),
        F.sum(F.col("quantity").cast("bigint")).alias("volume"),
        F.count(F.lit(1)).alias("n_trades"),
    )
