"""Generator jobs sized from the stored tables, and the feed-producer pipelines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom import schemas
from feedloom.functions import trade_fields as tf
from feedloom.functions.trade_json import accepted_trades, rejected_lines, trade_json
from feedloom.operators import tables as tbl
from feedloom.operators import trades as trade_ops
from feedloom.operators.trade_loads import TradeLoads
from feedloom.session import work_path
from feedloom.sources import generate, tables
from feedloom.streaming.producer import produce_trades

DEFAULT_SEED = 20240601
SERIES_START = dt.date(2015, 1, 1)


def _to_micros(ts: dt.datetime) -> int:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return int(ts.timestamp()) * 1_000_000 + ts.microsecond


def generate_trades(
    spark: SparkSession, tables_dir: str, n: int | None = None, seed: int = DEFAULT_SEED, t0: dt.datetime | None = None
) -> DataFrame:
    """Random trades; by default as many as feed lines, starting at the first arrival."""
    lines = tables.trade_lines(spark, tables_dir)
    if n is None or t0 is None:
        stats = lines.agg(F.count(F.lit(1)).alias("n"), F.unix_micros(F.min("received_at")).alias("t0")).first()
        n = stats["n"] if n is None else n
        first = stats["t0"] or 0
    t0_micros = _to_micros(t0) if t0 is not None else first
    return generate.trades(spark, n, seed, t0_micros)


def generate_phrases(spark: SparkSession, tables_dir: str, n: int | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """Random phrase lines; by default as many as the phrase feed holds."""
    if n is None:
        n = tables.phrase_lines(spark, tables_dir).count()
    return generate.phrases(spark, n, seed)


def generate_time_series(
    spark: SparkSession,
    tables_dir: str,
    start: dt.date = SERIES_START,
    end: dt.date | None = None,
    seed: int = DEFAULT_SEED,
    names: tuple[str, ...] = generate.DEFAULT_PARAM_NAMES,
    keys: DataFrame | None = None,
) -> DataFrame:
    """A random daily series for each (collection, key) of ``keys``, by default for every stored one.

    ``end`` (exclusive) defaults to the day after the store's latest date.
    """
    items = tables.series_items(spark, tables_dir)
    if end is None:
        last = items.agg(F.max("date")).first()[0]
        end = (last + dt.timedelta(days=1)) if last is not None else start
    wanted = (items if keys is None else keys).select("collection", "key").distinct()
    return generate.daily_series(wanted, start, end, seed, names)


def _after_stored_ids(trades: DataFrame) -> int:
    """A start time later than every id time in the stored table, so new ids never repeat one."""
    last = trades.agg(F.unix_micros(F.max(tf.uuid_time("timestamp")))).first()[0]
    return last + 1 if last is not None else 0


def _new_table(spark: SparkSession, stored: DataFrame, name: str) -> tuple[str, TradeLoads]:
    """A fresh work folder, and a trade table in it that holds the stored trades as its first load."""
    root = work_path(spark, name)
    table = TradeLoads("trading_" + root.rsplit("-", 1)[-1], "trade", f"{root}/trade")
    table.create(spark)
    table.store(stored, "stored")
    return root, table


def trade_store_and_publish(
    spark: SparkSession, tables_dir: str, n: int | None = None, seed: int = DEFAULT_SEED, table: TradeLoads | None = None
) -> DataFrame:
    """Generate trades, store them in the trade table and publish each as a JSON line.

    ``table`` is created if missing and keeps its rows; by default it is a new one that
    begins with the stored trades.  The generated trades are one load of it, so a
    retried run stores nothing twice.  Returns the published lines (``seq``, ``value``).
    """
    stored = tables.trade_table(spark, tables_dir)
    if n is None:
        n = stored.count()
    if table is None:
        _root, table = _new_table(spark, stored, "trade_store_and_publish")
    else:
        table.create(spark)
    generated = generate.trades(spark, n, seed, _after_stored_ids(stored)).withColumn(
        "price", tf.decimal_to_double("price")
    )
    table.store(generated, f"generated-{seed}")
    return generated.select("seq", trade_json().alias("value"))


def stream_store_and_publish(
    spark: SparkSession, tables_dir: str, n: int | None = None, seed: int = DEFAULT_SEED, batches: int = 4
) -> DataFrame:
    """The feed producer as a stream: each trade as stored, with its published JSON line.

    ``n`` trades, by default as many as are stored, come in so many ``batches``, one a second.
    """
    stored = tables.trade_table(spark, tables_dir)
    if n is None:
        n = stored.count()
    root, table = _new_table(spark, stored, "stream_store_and_publish")
    return produce_trades(
        spark, table, root, f"{root}/checkpoint", n, max(1, -(-n // batches)), seed, _after_stored_ids(stored), "1 second"
    )


def trade_generate_store_aggregate(
    spark: SparkSession, tables_dir: str, n: int | None = None, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate, store, publish and decode trades, then report truncated mean quantity per group."""
    existing = tables.trade_table(spark, tables_dir)
    if n is None:
        n = existing.count()
    t0 = _after_stored_ids(existing)
    generated = generate.trades(spark, n, seed, t0).withColumn("price", tf.decimal_to_double("price"))
    root = work_path(spark, "trade_generate_store_aggregate")
    tbl.write_trade_store(generated.select(*schemas.TRADE_COLUMNS), f"{root}/store")
    stored = tbl.read_trade_store(spark, f"{root}/store")
    stored.select(trade_json().alias("value")).write.mode("overwrite").text(f"{root}/published")
    published = spark.read.schema("value string").text(f"{root}/published")
    rejected_lines(published).write.mode("overwrite").parquet(f"{root}/rejected")
    trades = accepted_trades(published).select(*schemas.TRADE_COLUMNS)
    sums = trade_ops.quantity_sum_count(trades)
    return sums.select(
        "symbol",
        "direction",
        "exchange",
        F.col("trade_count").alias("n_trades"),
        F.expr("quantity_sum div trade_count").cast("double").alias("avg_quantity"),
    )
