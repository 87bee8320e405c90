"""Jobs that write the trade table: upserts, ingestion, overwrite/append, seeds.

Each job writes its table to a fresh folder under the session's checkpoint
folder and returns that table read back, so the result is what a later
reader of the store sees.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom import schemas
from feedloom.functions import trade_fields as tf
from feedloom.operators import feed_trades as ft
from feedloom.operators import tables as tbl
from feedloom.operators import trade_blocks
from feedloom.operators.trade_store import upsert
from feedloom.session import work_path
from feedloom.sources import tables

# The three fixed seed trades: symbol, direction, quantity, price, exchange.
SEED_TRADES = [
    ("1", "Buy", 1, 10.0, "FTSE"),
    ("2", "Buy", 1, 1.0, "EUREX"),
    ("3", "Sell", 1, 0.0, "NASDAQ"),
]


# Reference SQL (DuckDB dialect).
TRADE_UPSERT_SQL = """
WITH last_write AS (
  SELECT symbol, direction, quantity, price, exchange, "timestamp" FROM (
    SELECT *, row_number() OVER (PARTITION BY exchange, direction, symbol, "timestamp"
                                 ORDER BY written_at DESC, write_id DESC) AS r
    FROM trade_writes) WHERE r = 1)
SELECT * FROM last_write
UNION ALL
SELECT t.symbol, t.direction, t.quantity, t.price, t.exchange, t."timestamp" FROM trade_table t
WHERE NOT EXISTS (SELECT 1 FROM last_write w WHERE w.exchange = t.exchange AND w.direction = t.direction
                  AND w.symbol = t.symbol AND w."timestamp" = t."timestamp")
"""

TRADE_TABLE_OVERWRITE_APPEND_SQL = """
SELECT symbol, direction, quantity, price, exchange, "timestamp" FROM trade_table
UNION ALL
SELECT symbol, direction, quantity, price, exchange, "timestamp" FROM trade_writes
"""


def trade_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the write log into the stored table; the last write to a key wins."""
    stored, writes = tables.trade_table(spark, tables_dir), tables.trade_writes(spark, tables_dir)
    merged = upsert(stored, writes, ["written_at", "write_id"])
    path = work_path(spark, "trade_upsert")
    tbl.write_trade_store(merged, path)
    return tbl.read_trade_store(spark, path)


def trade_json_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load accepted feed trades into the stored table, replacing equal keys."""
    lines = tables.trade_lines(spark, tables_dir)
    stored = tables.trade_table(spark, tables_dir)
    path = work_path(spark, "trade_json_ingest")
    trades = ft.accepted_with_ids(lines, stored, rejects_path=f"{path}-rejected", again=True)
    merged = ft.ingest(stored, trades)
    tbl.write_trade_store(merged, path)
    return tbl.read_trade_store(spark, path)


def trade_store_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring the trade table up to date with the write log and the feed; return mean quantities per group.

    The table is kept in blocks of one exchange and day.  Rejected lines lie beside it in
    ``rejected``, invalid rows in ``invalid``, each with the reason.
    """
    path = work_path(spark, "trade_store_refresh")
    store = trade_blocks.trade_blocks(spark, path)
    trade_blocks.fill(store, tables.trade_table(spark, tables_dir))
    lines, writes = tables.trade_lines(spark, tables_dir), tables.trade_writes(spark, tables_dir)
    trade_blocks.refresh(store, writes, lines, 1, f"{path}/rejected")
    return trade_blocks.mean_quantities(store)


def trade_json_ingest_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines the ingestion quarantines, with the reason."""
    from feedloom.functions.trade_json import rejected_lines

    return rejected_lines(tables.trade_lines(spark, tables_dir))


def trade_table_overwrite_append(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Overwrite a table with the stored trades, append the write log's trades, read it back."""
    path = target or work_path(spark, "trade_table_overwrite_append")
    tbl.overwrite(tables.trade_table(spark, tables_dir).select(*schemas.TRADE_COLUMNS), path)
    tbl.append(tables.trade_writes(spark, tables_dir).select(*schemas.TRADE_COLUMNS), path)
    return tbl.read(spark, path, schemas.TRADE)


def seed_trades(spark: SparkSession, at_micros: int | None = None) -> DataFrame:
    """The three seed trades, each with a new time-based id taken from the clock."""
    now = at_micros if at_micros is not None else time.time_ns() // 1000
    node = uuid.getnode() | 0x010000000000
    rows = [(s, d, q, p, e, i) for i, (s, d, q, p, e) in enumerate(SEED_TRADES)]
    df = spark.createDataFrame(
        rows, "symbol string, direction string, quantity int, price double, exchange string, i int"
    )
    clock = uuid.uuid4().int & 0x3FFF
    ticks = F.lit(now * 10 + tf.UUID_EPOCH_TICKS) + F.col("i")
    return df.select(
        *schemas.TRADE_COLUMNS[:-1],
        tf.time_based_id(ticks, F.lit(clock), F.lit(node)).alias("timestamp"),
    )


def seed_trades_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored table with the three seed trades added under new ids."""
    combined = tables.trade_table(spark, tables_dir).unionByName(seed_trades(spark))
    path = work_path(spark, "seed_trades_load")
    tbl.write_trade_store(combined, path)
    return tbl.read_trade_store(spark, path)
