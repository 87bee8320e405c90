"""The trade table in blocks of one exchange and day, with the quantity totals of each block.

Writes go to the blocks of their keys; all others keep their files.  Mean quantities come
from the totals, so that they follow each load without a scan of the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom import schemas
from feedloom.functions import trade_fields as tf
from feedloom.functions.trade_json import PRICE_DOUBLE
from feedloom.operators.block_store import BlockStore
from feedloom.operators.feed_trades import accepted_with_ids
from feedloom.operators.trade_store import upsert
from feedloom.streaming.blocks import BLOCK

DAY_MICROS = 86_400_000_000
#: Days that far apart share their blocks, which bounds the number of blocks.
MOST_DAYS = 4096
GROUP = ["symbol", "direction", "exchange"]
#: Columns that order the writes: time, then the write log before the feed, then the number in either.
WRITE_ORDER = ["written_at", "from_feed", "number"]
#: Columns that order the lines of the feeds.
ARRIVAL = ["received_at", "line_id"]


def day_number(time: Column) -> Column:
    """Number of an instant's UTC day, from 0 to ``MOST_DAYS - 1``; null becomes 0."""
    return F.coalesce(F.pmod(F.floor(F.unix_micros(time) / F.lit(DAY_MICROS)), F.lit(MOST_DAYS)), F.lit(0)).cast("bigint")


def trade_block() -> Column:
    """The block of a trade: the day in its id, and its exchange; unknown exchanges share one block a day."""
    exchange = F.array_position(F.array(*[F.lit(e) for e in tf.EXCHANGES]), F.col("exchange"))
    return day_number(tf.uuid_time("timestamp")) * (len(tf.EXCHANGES) + 1) + F.coalesce(exchange, F.lit(0))


def group_totals(trades: DataFrame) -> DataFrame:
    """Quantity sum and count of the valid trades of each group in each block."""
    return trades.where(tf.trade_is_valid()).groupBy(BLOCK, *GROUP).agg(
        F.sum("quantity").alias("quantity_sum"), F.count(F.lit(1)).alias("n_trades")
    )


def invalid_trades(trades: DataFrame) -> DataFrame:
    """The invalid trades with the reason."""
    return trades.withColumn("reason", tf.trade_problem()).where(F.col("reason").isNotNull())


def trade_blocks(spark: SparkSession, path: str) -> BlockStore:
    """The block store of a trade table at ``path``."""
    derived = {"totals": group_totals, "invalid": invalid_trades}
    return BlockStore(spark, path, schemas.TRADE, ("direction", "symbol", "timestamp"), derived)


def fed_trade_blocks(spark: SparkSession, path: str) -> BlockStore:
    """The block store of a trade table that keeps the arrival of each row, so that late trades replace no later ones."""
    row = T.StructType([*schemas.TRADE.fields, *[schemas.FEED_LINE[c] for c in ARRIVAL]])
    return BlockStore(spark, path, row, ("direction", "symbol", "timestamp"))


def fill(store: BlockStore, trades: DataFrame) -> None:
    """Store a whole trade table as the first load; columns that it lacks are null."""
    missing = {f.name: F.lit(None).cast(f.dataType) for f in store.row.fields if f.name not in trades.columns}
    store.replace(trades.withColumns({**missing, BLOCK: trade_block()}), 0)


def apply_writes(store: BlockStore, writes: DataFrame, order: list[str], load: int) -> None:
    """Upsert ``writes`` in the order of the columns ``order``; only blocks that hold their keys are read and rewritten.

    If the store keeps the columns of ``order``, its rows take part in the order, nulls first.
    """
    columns = store.row.fieldNames()
    touched = [r[0] for r in writes.select(trade_block()).distinct().collect()]
    stored = store.read(touched, before=load)
    if set(order) <= set(columns):
        rivals = stored.join(writes.select(*schemas.TRADE_KEY), schemas.TRADE_KEY, "left_semi")
        writes = writes.select(*columns).unionByName(rivals.select(*columns))
    merged = upsert(stored, writes, order, columns)
    store.replace(merged.withColumn(BLOCK, trade_block()), load, touched)


def ids_near(store: BlockStore, times: DataFrame, before: int) -> DataFrame:
    """The stored rows whose ids could equal new ones made from the instants in the only column of ``times``."""
    # A new id has its instant as time, or moves on by some ticks: it stays within the day, or just after midnight.
    days = [r[0] for r in times.select(day_number(F.col(times.columns[0]))).distinct().collect()]
    width = len(tf.EXCHANGES) + 1
    near = {(day + later) % MOST_DAYS * width + e for day in days for later in (0, 1) for e in range(width)}
    return store.read(near, before=before)


def refresh(store: BlockStore, writes: DataFrame, lines: DataFrame, load: int, rejects_path: str) -> None:
    """Apply a write log and the accepted trades of feed lines, in the order of their times.

    On equal times the write log goes first.  Trades without an id get new ones that no
    stored trade, write or line has.  Rejected lines go to ``rejects_path`` with the reason.
    """
    known = ids_near(store, lines.select("received_at"), load).select("timestamp").unionByName(writes.select("timestamp"))
    trades = accepted_with_ids(lines, known, rejects_path)
    prices = [F.col(PRICE_DOUBLE if c == "price" else c).alias(c) for c in schemas.TRADE_COLUMNS]
    logged = writes.select(*schemas.TRADE_COLUMNS, "written_at", F.lit(False).alias("from_feed"), F.col("write_id").alias("number"))
    fed = trades.select(*prices, F.col("received_at").alias("written_at"), F.lit(True).alias("from_feed"), F.col("line_id").alias("number"))
    apply_writes(store, logged.unionByName(fed), WRITE_ORDER, load)


def mean_quantities(store: BlockStore) -> DataFrame:
    """Number of valid trades and mean quantity, its fraction dropped, of each symbol, direction and exchange."""
    sums = store.read_derived("totals").groupBy(*GROUP).agg(F.sum("quantity_sum").alias("_sum"), F.sum("n_trades").alias("n_trades"))
    return sums.select(*GROUP, "n_trades", F.expr("_sum div n_trades").cast("double").alias("avg_quantity"))
