"""Streaming jobs over the trade feed.

Every job takes the feed location, an output folder and a checkpoint folder,
an optional processing-time ``interval`` (replay everything available when
omitted) and an optional ``run_seconds``.  Results go to tables under the
output folder; rejected lines go to a quarantine table next to them.
Restarting a job with the same checkpoint continues where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom import schemas
from feedloom.functions.text import batch_id, batch_start
from feedloom.functions.trade_json import PRICE_DOUBLE, accepted_trades, decode_trades, keep_where, rejected_lines
from feedloom.operators.block_store import BlockStore
from feedloom.operators.feed_trades import avg_by_symbol_direction, avg_price_by_symbol, mean_of_parts
from feedloom.operators.trade_bars import last_versions, minute_bars, with_trade_time
from feedloom.operators.trade_blocks import ARRIVAL, apply_writes, fed_trade_blocks, fill, ids_near
from feedloom.operators.trade_store import assign_missing_ids
from feedloom.sources.feeds import line_stream, text_feeds
from feedloom.streaming.blocks import BLOCK, BlockTable, hour_of
from feedloom.streaming.running import RunningTable
from feedloom.streaming.sinks import EpochSink, run_stream, run_streams


def _run_means(means: DataFrame, lines: DataFrame, keys: list[str], schema: T.StructType, out: str, checkpoint: str,
               interval, run_seconds) -> DataFrame:
    """Write the changed means after each micro-batch and, side by side, the rejected lines with their reason."""
    sink = EpochSink(f"{out}/means")
    rejected = rejected_lines(lines).writeStream.format("parquet").option("path", f"{out}/rejected")
    run_streams(
        [(means.writeStream.outputMode("update").foreachBatch(sink), f"{checkpoint}/means"), (rejected, f"{checkpoint}/rejected")],
        interval,
        run_seconds,
    )
    return sink.read_latest(lines.sparkSession, schema, keys)


def land_lines(
    spark: SparkSession, feed_path: str, out: str, checkpoint: str, interval=None, run_seconds=None,
    parallelism: int | None = None,
) -> DataFrame:
    """Land raw lines of both feeds, tagged with their arrival batch, exactly once.

    The file sink commits each micro-batch through its own log, so a restart
    from the checkpoint neither loses nor repeats a line.
    """
    lines = line_stream(spark, feed_path, parallelism=parallelism).select(
        "line_id", "feed", "received_at", batch_id("received_at").alias("batch_id"), "value"
    )
    run_stream(lines.writeStream.format("parquet").option("path", f"{out}/lines"), f"{checkpoint}/lines",
               interval, run_seconds)
    return spark.read.schema(LANDED).parquet(f"{out}/lines")


LANDED = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("feed", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

BATCH_REPORT = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("batch_start", T.TimestampType()),
        T.StructField("n_feed1", T.LongType()),
        T.StructField("n_feed2", T.LongType()),
        T.StructField("first_received", T.TimestampType()),
        T.StructField("last_received", T.TimestampType()),
    ]
)


def micro_batches(
    spark: SparkSession, feed_path: str, out: str, checkpoint: str, interval=None, run_seconds=None,
    parallelism: int | None = None,
) -> DataFrame:
    """Size and extent of each 10-second arrival batch over both feeds.

    Each micro-batch appends a partial report of its own lines per arrival
    batch; no state is kept between micro-batches.  The reader adds the counts
    and takes the least and greatest arrival times, so an arrival batch cut
    across micro-batches is reported whole.
    """
    lines = line_stream(spark, feed_path, parallelism=parallelism)
    sink = EpochSink(f"{out}/batches")
    run_stream(lines.writeStream.foreachBatch(_BatchReport(sink)), checkpoint, interval, run_seconds)
    parts = sink.read_all(spark, BATCH_REPORT)
    return parts.groupBy("batch_id").agg(
        F.first("batch_start").alias("batch_start"),
        F.sum("n_feed1").alias("n_feed1"),
        F.sum("n_feed2").alias("n_feed2"),
        F.min("first_received").alias("first_received"),
        F.max("last_received").alias("last_received"),
    )


class _BatchReport:
    """Reports one micro-batch's lines per arrival batch."""

    def __init__(self, sink: EpochSink):
        self.sink = sink

    def __call__(self, lines: DataFrame, epoch_id: int) -> None:
        report = (
            lines.groupBy(batch_id("received_at").alias("batch_id"))
            .agg(
                F.count(F.when(F.col("feed") == 1, 1)).alias("n_feed1"),
                F.count(F.when(F.col("feed") == 2, 1)).alias("n_feed2"),
                F.min("received_at").alias("first_received"),
                F.max("received_at").alias("last_received"),
            )
            .select("batch_id", batch_start("batch_id").alias("batch_start"), "n_feed1", "n_feed2",
                    "first_received", "last_received")
        )
        self.sink.write(report, epoch_id)


UNION_COLUMNS = ["line_id", "feed", "symbol", "direction", "quantity", "price", "exchange", "timestamp"]

UNION_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("feed", T.IntegerType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("direction", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("price", T.DecimalType(38, 18)),
        T.StructField("exchange", T.StringType()),
        T.StructField("timestamp", T.StringType()),
    ]
)


class _SplitBatch:
    """Decodes a micro-batch once and writes accepted trades and rejected lines."""

    def __init__(self, accepted: EpochSink, rejected: EpochSink, columns: list[str]):
        self.accepted = accepted
        self.rejected = rejected
        self.columns = columns

    def __call__(self, lines: DataFrame, epoch_id: int) -> None:
        decoded = decode_trades(lines).persist()
        try:
            self.accepted.write(keep_where(decoded, F.col("accepted"), self.columns), epoch_id)
            quarantined = keep_where(decoded, ~F.col("accepted"), [*schemas.FEED_LINE.fieldNames(), "reason"])
            self.rejected.write(quarantined, epoch_id)
        finally:
            decoded.unpersist()


def feeds_union(
    spark: SparkSession, feed_path: str, out: str, checkpoint: str, interval=None, run_seconds=None,
    parallelism: int | None = None,
) -> DataFrame:
    """Read feed 1 and feed 2 as two streams, merge them and keep every accepted trade, duplicates included.

    Each micro-batch is decoded once; accepted trades and rejected lines go to
    their own tables, one folder per micro-batch.
    """
    merged = line_stream(spark, feed_path, feed=1, parallelism=parallelism).unionByName(
        line_stream(spark, feed_path, feed=2, parallelism=parallelism)
    )
    accepted, rejected = EpochSink(f"{out}/trades"), EpochSink(f"{out}/rejected")
    run_stream(merged.writeStream.foreachBatch(_SplitBatch(accepted, rejected, UNION_COLUMNS)), f"{checkpoint}/trades",
               interval, run_seconds)
    return accepted.read_all(spark, UNION_SCHEMA).select(*UNION_COLUMNS)


ARRIVED_TRADE = T.StructType([*UNION_SCHEMA.fields, T.StructField("received_at", T.TimestampType())])


class _AddTrades:
    """Decodes a micro-batch once, adds its trades to the running table and sets rejected lines aside."""

    def __init__(self, table: RunningTable, rejected: EpochSink):
        self.table = table
        self.rejected = rejected

    def __call__(self, lines: DataFrame, epoch_id: int) -> None:
        decoded = decode_trades(lines).persist()
        try:
            trades = keep_where(decoded, F.col("accepted"), ARRIVED_TRADE.fieldNames())
            self.table.update(trades.withColumn("block", hour_of("received_at")), epoch_id)
            self.rejected.write(keep_where(decoded, ~F.col("accepted"), [*schemas.FEED_LINE.fieldNames(), "reason"]), epoch_id)
        finally:
            decoded.unpersist()


def _numbered_trades(
    spark: SparkSession, feed_path: str, out: str, checkpoint: str, interval, run_seconds,
    max_files_per_trigger: int | None, parallelism: int | None,
) -> DataFrame:
    """All accepted trades with the number and price sums of their symbol's trades so far, kept by the stream.

    Order is arrival: ``received_at``, then ``line_id``.  Late lines correct the rows after
    them: see ``running.RunningTable``.
    """
    # Whole and fractional parts of prices are summed apart, so that sums may pass the 10^20 that fit beside 18 places.
    fraction = F.col("price") % F.lit(1)
    amounts = {
        "seq_in_symbol": ("bigint", F.lit(1)),
        "whole_sum": ("decimal(38,0)", F.col("price") - fraction),
        "fraction_sum": ("decimal(38,18)", fraction),
    }
    table = RunningTable(f"{out}/trades", ARRIVED_TRADE, "symbol", ["received_at", "line_id"], amounts)
    lines = line_stream(spark, feed_path, max_files_per_trigger=max_files_per_trigger, parallelism=parallelism)
    handler = _AddTrades(table, EpochSink(f"{out}/rejected"))
    run_stream(lines.writeStream.foreachBatch(handler), f"{checkpoint}/trades", interval, run_seconds)
    return table.read(spark)


def running_mean(spark: SparkSession, feed_path: str, out: str, checkpoint: str, interval=None, run_seconds=None,
                 max_files_per_trigger: int | None = None, parallelism: int | None = None) -> DataFrame:
    """After each accepted trade, the exact mean price so far of its symbol.

    One row per accepted trade; rejected lines go to a quarantine table.
    """
    trades = _numbered_trades(spark, feed_path, out, checkpoint, interval, run_seconds, max_files_per_trigger, parallelism)
    mean = mean_of_parts("whole_sum", "fraction_sum", "seq_in_symbol")
    return trades.select("line_id", batch_id("received_at").alias("batch_id"), "symbol", mean.alias("avg_price"))


HISTORY_COLUMNS = ["line_id", "symbol", "direction", "quantity", "price", "exchange", "timestamp", "seq_in_symbol"]


def trade_history(spark: SparkSession, feed_path: str, out: str, checkpoint: str, interval=None, run_seconds=None,
                  max_files_per_trigger: int | None = None, parallelism: int | None = None) -> DataFrame:
    """Append accepted trades to a history table, numbered per symbol in arrival order."""
    trades = _numbered_trades(spark, feed_path, out, checkpoint, interval, run_seconds, max_files_per_trigger, parallelism)
    return trades.select(*HISTORY_COLUMNS)


TIMED_TRADE = T.StructType(
    [
        *[f for f in ARRIVED_TRADE.fields if f.name not in ("feed", "price")],
        T.StructField(PRICE_DOUBLE, T.DoubleType()),
        T.StructField("trade_time", T.TimestampType()),
    ]
)

BAR = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("minute", T.TimestampType()),
        *[T.StructField(name, T.DoubleType()) for name in ("open", "high", "low", "close")],
        T.StructField("volume", T.LongType()),
        T.StructField("n_trades", T.LongType()),
    ]
)


class _AddToBars:
    """Puts the trades of a micro-batch into the hours they happened in and makes the bars of those hours anew.

    All versions of a trade carry its id and so its time: they meet in one hour.
    """

    def __init__(self, table: BlockTable, rejected: EpochSink):
        self.table = table
        self.rejected = rejected

    def __call__(self, lines: DataFrame, epoch_id: int) -> None:
        spark = lines.sparkSession
        decoded = decode_trades(lines).persist()
        try:
            self.rejected.write(keep_where(decoded, ~F.col("accepted"), [*schemas.FEED_LINE.fieldNames(), "reason"]), epoch_id)
            columns = [name for name in TIMED_TRADE.fieldNames() if name != "trade_time"]
            new = with_trade_time(keep_where(decoded, F.col("accepted"), columns)).withColumn(BLOCK, hour_of("trade_time"))
            hours = {r[0] for r in new.select(BLOCK).distinct().collect()}
            if not hours:
                return
            stored = {hour: epoch for hour, epoch in self.table.versions(spark, "bars", before=epoch_id).items() if hour in hours}
            trades = last_versions(new.unionByName(self.table.read(spark, "trades", TIMED_TRADE, stored)))
            self.table.write(trades, "trades", epoch_id)
            written = self.table.read(spark, "trades", TIMED_TRADE, dict.fromkeys(hours, epoch_id))
            self.table.write(minute_bars(written).withColumn(BLOCK, hour_of("minute")), "bars", epoch_id)
        finally:
            decoded.unpersist()


def trade_bars(spark: SparkSession, feed_path: str, out: str, checkpoint: str, interval=None, run_seconds=None,
               max_files_per_trigger: int | None = None, parallelism: int | None = None) -> DataFrame:
    """One-minute price bars per symbol by the trades' own time.

    Late trades and trades sent again with other values correct bars already written, however
    late they come; only the hours they belong to are rewritten.
    """
    table = BlockTable(f"{out}/bars")
    lines = line_stream(spark, feed_path, max_files_per_trigger=max_files_per_trigger, parallelism=parallelism)
    run_stream(lines.writeStream.foreachBatch(_AddToBars(table, EpochSink(f"{out}/rejected"))), f"{checkpoint}/bars", interval, run_seconds)
    return table.read(spark, "bars", BAR, table.versions(spark, "bars")).drop(BLOCK)


GROUP_MEANS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("direction", T.StringType()),
        T.StructField("avg_price", T.DoubleType()),
        T.StructField("avg_quantity", T.DoubleType()),
        T.StructField("n_trades", T.LongType()),
    ]
)


def means_by_symbol_direction(
    spark: SparkSession, feed_path: str, out: str, checkpoint: str, interval=None, run_seconds=None,
    parallelism: int | None = None,
) -> DataFrame:
    """Running exact mean price and quantity per (symbol, direction), updated groups written each batch.

    The sums and counts live in Spark's state store; each micro-batch writes the
    groups it changed, and the reader keeps each group's latest row.
    """
    lines = line_stream(spark, feed_path, parallelism=parallelism)
    means = avg_by_symbol_direction(accepted_trades(lines))
    return _run_means(means, lines, ["symbol", "direction"], GROUP_MEANS, out, checkpoint, interval, run_seconds)


SYMBOL_MEANS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("avg_price", T.DoubleType()),
        T.StructField("n_trades", T.LongType()),
    ]
)


def text_mean_prices(
    spark: SparkSession, feed_paths: tuple[str, str], out: str, checkpoint: str, interval=None, run_seconds=None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Mean price per symbol over two folders of plain text, whose lines carry no id or arrival time."""
    lines = text_feeds(spark, feed_paths, max_files_per_trigger)
    means = avg_price_by_symbol(accepted_trades(lines))
    return _run_means(means, lines, ["symbol"], SYMBOL_MEANS, out, checkpoint, interval, run_seconds)


class _IngestBatch:
    """Upserts the accepted trades of a micro-batch into the stored table, as load ``epoch_id + 1``.

    Missing ids differ from those that the batch's lines name and from all ids stored by
    earlier loads.  A replayed micro-batch reads the table as it was before, so it gives the
    same ids and replaces its own load.
    """

    def __init__(self, store: BlockStore, rejected: EpochSink):
        self.store = store
        self.rejected = rejected

    def __call__(self, lines: DataFrame, epoch_id: int) -> None:
        decoded = decode_trades(lines).drop("value").persist()
        try:
            self._write(decoded, epoch_id)
        finally:
            decoded.unpersist()

    def _write(self, decoded: DataFrame, epoch_id: int) -> None:
        line_cols = ["line_id", "feed", "received_at"]
        trades = keep_where(decoded, F.col("accepted"), [*line_cols, *schemas.TRADE_COLUMNS, PRICE_DOUBLE])
        self.rejected.write(keep_where(decoded, ~F.col("accepted"), [*line_cols, "reason"]), epoch_id)
        load = epoch_id + 1
        owner = [c for c in schemas.TRADE_KEY if c != "timestamp"]
        stored = ids_near(self.store, trades.where(F.col("timestamp").isNull()).select("received_at"), load)
        existing = (
            decoded.select(F.lower("named_id").alias("timestamp")).where(F.col("timestamp").isNotNull())
            .unionByName(stored.select(F.lower("timestamp").alias("timestamp"), *owner), allowMissingColumns=True)
        )
        prices = [F.col(PRICE_DOUBLE if c == "price" else c).alias(c) for c in schemas.TRADE_COLUMNS]
        writes = assign_missing_ids(trades, existing).select(*prices, *ARRIVAL).persist()
        try:
            apply_writes(self.store, writes, ARRIVAL, load)
        finally:
            writes.unpersist()


def ingest(spark: SparkSession, feed_path: str, base: DataFrame, out: str, checkpoint: str, interval=None,
           run_seconds=None, max_files_per_trigger: int | None = None, parallelism: int | None = None) -> DataFrame:
    """Continuously upsert accepted feed trades into the trade table at ``out``, which begins as ``base``.

    Trades count in arrival order, however late their files come: the last one with a key
    replaces the row.  Each micro-batch reads and rewrites only the days and exchanges of its
    trades.
    """
    store = fed_trade_blocks(spark, f"{out}/table")
    if store.current().isEmpty():
        fill(store, base)
    raw = line_stream(spark, feed_path, max_files_per_trigger=max_files_per_trigger, parallelism=parallelism)
    handler = _IngestBatch(store, EpochSink(f"{out}/rejected"))
    run_stream(raw.writeStream.foreachBatch(handler), f"{checkpoint}/table", interval, run_seconds)
    return store.read().select(*schemas.TRADE_COLUMNS)
