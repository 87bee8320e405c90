"""Jobs over the stored trade table: validation, typed views, lookups, aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.operators import trades as ops
from feedloom.operators.trade_store import lookup_batch
from feedloom.operators.trade_versions import lookup_as_of
from feedloom.session import work_path
from feedloom.sources import tables

# Reference SQL (DuckDB dialect) over the stored tables, used by the tests as an
# independent statement of what the jobs return.
VALID_TRADES_SQL = """
SELECT * FROM trade_table
WHERE symbol IS NOT NULL AND direction IS NOT NULL AND quantity IS NOT NULL AND price IS NOT NULL
  AND exchange IS NOT NULL AND "timestamp" IS NOT NULL
  AND direction IN ('Buy', 'Sell') AND exchange IN ('EUREX', 'FTSE', 'NASDAQ')
  AND regexp_matches("timestamp", '^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$')
"""

AVG_QUANTITY_SQL = f"""
SELECT symbol, direction, exchange, CAST(sum(CAST(quantity AS BIGINT)) // count(*) AS DOUBLE) AS avg_quantity
FROM ({VALID_TRADES_SQL}) GROUP BY symbol, direction, exchange
"""

QUANTITY_SUM_COUNT_SQL = f"""
SELECT symbol, direction, exchange, CAST(sum(quantity) AS BIGINT) AS quantity_sum, count(*) AS trade_count
FROM ({VALID_TRADES_SQL}) GROUP BY symbol, direction, exchange
"""

TRADES_ALL_SQL = f"""
SELECT symbol, direction, quantity, price, exchange, "timestamp" FROM ({VALID_TRADES_SQL})
"""

_TICKS_SQL = """CASE WHEN regexp_matches("timestamp", '^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$')
    THEN CAST(('0x' || substr(lower("timestamp"), 16, 3) || substr(lower("timestamp"), 10, 4)
               || substr(lower("timestamp"), 1, 8)) AS BIGINT) END"""

TRADE_ID_TIME_SQL = f"""
SELECT exchange, direction, symbol, "timestamp", ticks,
       make_timestamp((ticks - 122192928000000000) // 10) AS id_time
FROM (SELECT *, {_TICKS_SQL} AS ticks FROM trade_table)
"""

TRADES_TYPED_SQL = f"""
SELECT symbol, direction, quantity, price, exchange, "timestamp",
       make_timestamp(({_TICKS_SQL} - 122192928000000000) // 10) AS trade_time
FROM ({VALID_TRADES_SQL})
"""

TRADES_CLUSTERED_ORDER_SQL = f"""
SELECT symbol, direction, quantity, price, exchange, "timestamp",
       row_number() OVER (PARTITION BY exchange ORDER BY direction, symbol, {_TICKS_SQL}, lower("timestamp")) AS pos
FROM ({VALID_TRADES_SQL})
"""

TRADES_BY_EXCHANGE_SQL = f"""
SELECT symbol, direction, quantity, price, exchange, "timestamp",
       row_number() OVER (ORDER BY direction, symbol, {_TICKS_SQL}, lower("timestamp")) AS pos
FROM ({VALID_TRADES_SQL}) WHERE exchange = 'FTSE'
"""

TRADES_BY_EXCHANGE_DIRECTION_SQL = f"""
SELECT symbol, direction, quantity, price, exchange, "timestamp",
       row_number() OVER (ORDER BY symbol, {_TICKS_SQL}, lower("timestamp")) AS pos
FROM ({VALID_TRADES_SQL}) WHERE exchange = 'FTSE' AND direction = 'Sell'
"""

DOMAIN_CHECK_SQL = """
SELECT exchange, direction, symbol, "timestamp",
       coalesce(direction IN ('Buy', 'Sell'), false) AS direction_ok,
       coalesce(exchange IN ('EUREX', 'FTSE', 'NASDAQ'), false) AS exchange_ok
FROM trade_table
"""


def set_aside(spark: SparkSession, rejected: DataFrame, name: str) -> str:
    """Write rejected rows (with their reason) to a fresh quarantine folder; return its path."""
    path = work_path(spark, f"{name}-rejected")
    rejected.write.mode("overwrite").parquet(path)
    return path


def avg_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer-truncated mean quantity per symbol, direction and exchange over valid stored trades.

    Invalid rows are set aside with their reason in a quarantine folder.
    """
    valid, rejected = ops.split_valid(tables.trade_table(spark, tables_dir))
    set_aside(spark, rejected, "avg_quantity")
    return ops.avg_quantity(valid)


def quantity_sum_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mergeable quantity sum and trade count per symbol, direction and exchange."""
    return ops.quantity_sum_count(ops.valid_trades(tables.trade_table(spark, tables_dir)))


def trades_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid stored trades with the instant embedded in each id; invalid rows set aside with a reason."""
    typed, rejected = ops.typed_trades(tables.trade_table(spark, tables_dir))
    set_aside(spark, rejected, "trades_typed")
    return typed


def trades_typed_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored trade rows that fail validation, with the reason."""
    _typed, rejected = ops.typed_trades(tables.trade_table(spark, tables_dir))
    return rejected


def trades_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid stored trade, unpaged."""
    return ops.valid_trades(tables.trade_table(spark, tables_dir))


def trades_by_exchange(spark: SparkSession, tables_dir: str, exchange: str = "FTSE") -> DataFrame:
    """Valid trades of one exchange, numbered in clustering order."""
    return ops.by_exchange(tables.trade_table(spark, tables_dir), exchange)


def trades_by_exchange_direction(
    spark: SparkSession, tables_dir: str, exchange: str = "FTSE", direction: str = "Sell"
) -> DataFrame:
    """Valid trades of one exchange and direction, numbered in clustering order."""
    return ops.by_exchange_direction(tables.trade_table(spark, tables_dir), exchange, direction)


def trades_by_exchange_direction_symbol(
    spark: SparkSession, tables_dir: str, exchange: str = "FTSE", direction: str = "Sell", symbol: str | None = None
) -> DataFrame:
    """Valid trades of one exchange, direction and symbol, numbered in id time order.

    Without a symbol the busiest symbol of the table is looked up, found by one
    aggregation over the table.
    """
    trades = tables.trade_table(spark, tables_dir)
    if symbol is None:
        top = (
            ops.valid_trades(trades)
            .groupBy("symbol")
            .count()
            .orderBy(F.col("count").desc(), F.col("symbol"))
            .select("symbol")
            .first()
        )
        symbol = top[0] if top else ""
    return ops.by_exchange_direction_symbol(trades, exchange, direction, symbol)


def trades_natural_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid trades numbered by symbol, direction, exchange."""
    return ops.natural_order(tables.trade_table(spark, tables_dir))


def trades_clustered_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid trades numbered within each exchange in clustering order."""
    return ops.clustered_order(tables.trade_table(spark, tables_dir))


def trades_to_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid stored trade as one JSON line."""
    return ops.to_json_lines(ops.valid_trades(tables.trade_table(spark, tables_dir)))


def trade_domain_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Direction and exchange flags for every stored row."""
    return ops.domain_check(tables.trade_table(spark, tables_dir))


def price_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored double prices as decimal(38,18) and back."""
    return ops.price_round_trip(tables.trade_table(spark, tables_dir))


def trade_id_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticks and instant embedded in every stored id."""
    return ops.id_times(tables.trade_table(spark, tables_dir))


def preview_limit(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first n stored rows, in no defined order."""
    return ops.preview(tables.trade_table(spark, tables_dir), n)


def trade_lookup_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers to every stored lookup request by key prefix; invalid requests set aside with a reason."""
    answers, rejected = lookup_batch(tables.trade_table(spark, tables_dir), tables.lookup_requests(spark, tables_dir))
    set_aside(spark, rejected, "trade_lookup_batch")
    return answers


def trade_lookup_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup requests that are not a valid key prefix, with the reason."""
    _answers, rejected = lookup_batch(tables.trade_table(spark, tables_dir), tables.lookup_requests(spark, tables_dir))
    return rejected


TRADE_LOOKUP_AS_OF_SQL = """
WITH states AS (
  SELECT symbol, direction, quantity, price, exchange, "timestamp", NULL AS since, NULL AS write_id FROM trade_table
  UNION ALL
  SELECT symbol, direction, quantity, price, exchange, "timestamp", written_at, write_id FROM trade_writes
), versions AS (
  SELECT *, lead(since) OVER (PARTITION BY exchange, direction, symbol, "timestamp"
                              ORDER BY since NULLS FIRST, write_id) AS until FROM states
), valid AS (
  SELECT * FROM versions WHERE quantity IS NOT NULL AND price IS NOT NULL AND direction IN ('Buy', 'Sell')
  AND exchange IN ('EUREX', 'FTSE', 'NASDAQ')
  AND regexp_full_match("timestamp", '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[89abAB][0-9a-fA-F]{3}-[0-9a-fA-F]{12}')
)
SELECT request_id, count(v.exchange) AS n_trades, CAST(coalesce(sum(v.quantity), 0) AS BIGINT) AS quantity_sum
FROM lookup_requests r LEFT JOIN valid v
  ON (r.exchange IS NULL OR r.exchange = v.exchange) AND (r.direction IS NULL OR r.direction = v.direction)
  AND (r.symbol IS NULL OR r.symbol = v.symbol)
  AND (v.since IS NULL OR v.since <= r.requested_at) AND (v.until IS NULL OR v.until > r.requested_at)
WHERE (r.exchange IS NULL OR r.exchange IN ('EUREX', 'FTSE', 'NASDAQ')) AND (r.direction IS NULL OR r.direction IN ('Buy', 'Sell'))
  AND (r.direction IS NULL OR r.exchange IS NOT NULL) AND (r.symbol IS NULL OR r.direction IS NOT NULL)
GROUP BY request_id
"""


def trade_lookup_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each stored lookup request found in the trade table as it stood when asked; invalid requests set aside."""
    stored, writes = tables.trade_table(spark, tables_dir), tables.trade_writes(spark, tables_dir)
    answers, rejected = lookup_as_of(stored, writes, tables.lookup_requests(spark, tables_dir))
    set_aside(spark, rejected, "trade_lookup_as_of")
    return answers
