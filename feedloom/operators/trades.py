"""Operators over the stored trade table.

All take a DataFrame with the six trade columns and return a DataFrame; none
collects.  Enum arguments are checked on the driver before any job runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions import trade_fields as tf
from feedloom.functions.trade_json import trade_json
from feedloom.operators.ordered import positions
from feedloom.schemas import TRADE_COLUMNS, TRADE_KEY


def split_valid(trades: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split trade rows into (valid rows, rejected rows with a ``reason``)."""
    ok = tf.trade_is_valid()
    valid = trades.where(ok)
    rejected = trades.where(~F.coalesce(ok, F.lit(False))).withColumn("reason", tf.trade_problem())
    return valid, rejected


def valid_trades(trades: DataFrame) -> DataFrame:
    return split_valid(trades)[0]


def typed_trades(trades: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid trades with ``trade_time``, the instant inside the id; and the rejects."""
    valid, rejected = split_valid(trades)
    return valid.withColumn("trade_time", tf.uuid_time("timestamp")), rejected


def domain_check(trades: DataFrame) -> DataFrame:
    """Key columns with flags telling whether direction and exchange are exact enum names."""
    return trades.select(
        *TRADE_KEY,
        F.coalesce(tf.direction_ok("direction"), F.lit(False)).alias("direction_ok"),
        F.coalesce(tf.exchange_ok("exchange"), F.lit(False)).alias("exchange_ok"),
    )


def id_times(trades: DataFrame) -> DataFrame:
    """Key columns with the id's tick count and embedded instant (null for non-v1 ids)."""
    ticks = tf.uuid_ticks("timestamp")
    return trades.select(*TRADE_KEY, ticks.alias("ticks"), tf.ticks_to_time(ticks).alias("id_time"))


def price_round_trip(trades: DataFrame) -> DataFrame:
    """Stored double price as ``decimal(38,18)`` (its shortest decimal text) and back; null from 10^20 on."""
    as_decimal = F.col("price").try_cast("decimal(38,18)")
    return trades.select(
        *TRADE_KEY,
        "price",
        as_decimal.alias("price_decimal"),
        tf.decimal_to_double(as_decimal).alias("price_back"),
    )


def to_json_lines(trades: DataFrame) -> DataFrame:
    """Key columns and ``value``, one JSON object holding all six fields."""
    return trades.select(*TRADE_KEY, trade_json().alias("value"))


def quantity_sum_count(trades: DataFrame) -> DataFrame:
    """Mergeable (sum, count) of quantity per symbol, direction and exchange.

    Spark aggregates each partition before the shuffle, so a hot symbol costs
    one partial row per task.
    """
    return trades.groupBy("symbol", "direction", "exchange").agg(
        F.sum(F.col("quantity").cast("bigint")).alias("quantity_sum"),
        F.count(F.lit(1)).alias("trade_count"),
    )


def avg_quantity(trades: DataFrame, exact: bool = False) -> DataFrame:
    """Mean quantity per symbol, direction and exchange.

    By default the 64-bit sum is divided by the count with the fraction dropped
    before the result becomes a double (1 and 2 give 1.0).  ``exact=True`` keeps
    the fraction.
    """
    sums = quantity_sum_count(trades)
    if exact:
        mean = F.col("quantity_sum") / F.col("trade_count")
    else:
        mean = F.expr("quantity_sum div trade_count").cast("double")
    return sums.select("symbol", "direction", "exchange", mean.alias("avg_quantity"))


def _clustering_order(include_direction: bool = True, include_symbol: bool = True):
    order = []
    if include_direction:
        order.append(F.col("direction"))
    if include_symbol:
        order.append(F.col("symbol"))
    order += [tf.uuid_ticks("timestamp"), F.lower(F.col("timestamp")), F.col("timestamp")]
    return order


def _check(value: str, allowed: tuple[str, ...], what: str) -> None:
    if value not in allowed:
        raise ValueError(f"{what} must be one of {', '.join(allowed)}; got {value!r}")


def by_exchange(trades: DataFrame, exchange: str) -> DataFrame:
    """Valid trades of one exchange numbered in the table's clustering order."""
    _check(exchange, tf.EXCHANGES, "exchange")
    rows = valid_trades(trades).where(F.col("exchange") == F.lit(exchange))
    return positions(rows, _clustering_order()).select(*TRADE_COLUMNS, "pos")


def by_exchange_direction(trades: DataFrame, exchange: str, direction: str) -> DataFrame:
    """Valid trades of one exchange and direction in clustering order."""
    _check(exchange, tf.EXCHANGES, "exchange")
    _check(direction, tf.DIRECTIONS, "direction")
    rows = valid_trades(trades).where((F.col("exchange") == F.lit(exchange)) & (F.col("direction") == F.lit(direction)))
    return positions(rows, _clustering_order(include_direction=False)).select(*TRADE_COLUMNS, "pos")


def by_exchange_direction_symbol(trades: DataFrame, exchange: str, direction: str, symbol: str) -> DataFrame:
    """Valid trades of one exchange, direction and symbol in id time order."""
    _check(exchange, tf.EXCHANGES, "exchange")
    _check(direction, tf.DIRECTIONS, "direction")
    rows = valid_trades(trades).where(
        (F.col("exchange") == F.lit(exchange))
        & (F.col("direction") == F.lit(direction))
        & (F.col("symbol") == F.lit(symbol))
    )
    return positions(rows, _clustering_order(False, False)).select(*TRADE_COLUMNS, "pos")


def natural_order(trades: DataFrame) -> DataFrame:
    """Valid trades numbered by (symbol, direction, exchange)."""
    order = [F.col("symbol"), F.col("direction"), F.col("exchange"), F.col("timestamp")]
    return positions(valid_trades(trades), order).select(*TRADE_COLUMNS, "pos")


def clustered_order(trades: DataFrame) -> DataFrame:
    """Valid trades numbered within their exchange in clustering order."""
    return positions(valid_trades(trades), _clustering_order(), within=["exchange"]).select(*TRADE_COLUMNS, "pos")


def preview(trades: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows in no defined order."""
    return trades.limit(n)
