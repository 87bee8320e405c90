"""Streaming feed producer: generate trades, store each, publish each as a JSON line.

Rows come from the ``rate-micro-batch`` source, which gives every micro-batch
the same row numbers when it is replayed.  Each micro-batch is one load of the trade
table and one folder of the published feed, in this order.  A replayed micro-batch
replaces both, so no trade is stored or published twice, and none is published
that the table does not hold.
"""

from __future__ import annotations

import json
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from feedloom import schemas
from feedloom.functions.trade_fields import decimal_to_double
from feedloom.functions.trade_json import trade_json
from feedloom.operators.trade_loads import TradeLoads
from feedloom.sources.generate import trade_columns
from feedloom.streaming.sinks import EpochSink

PUBLISHED = T.StructType([T.StructField("seq", T.LongType()), *schemas.TRADE.fields, T.StructField("value", T.StringType())])


class _StoreAndPublish:
    """Stores a micro-batch in the trade table, then publishes it."""

    def __init__(self, table: TradeLoads, published: EpochSink, producer: str):
        self.table = table
        self.published = published
        self.producer = producer

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        self.table.store(batch.select(*schemas.TRADE_COLUMNS), f"{self.producer}-{epoch_id}")
        self.published.write(batch.select("seq", *schemas.TRADE_COLUMNS, trade_json().alias("value")), epoch_id)


def _rows_done(query: StreamingQuery) -> int:
    """How many rows the finished micro-batches of this run have reached, counted from the stream's beginning."""
    progress = query.lastProgress
    end = json.loads(progress.json)["sources"][0]["endOffset"] if progress else None
    return end["offset"] if end else 0


def produce_trades(
    spark: SparkSession,
    table: TradeLoads,
    out: str,
    checkpoint: str,
    n: int,
    rows_per_batch: int,
    seed: int,
    start_micros: int,
    interval: str = "10 seconds",
    run_seconds: float | None = None,
    producer: str = "producer",
) -> DataFrame:
    """Produce ``n`` trades at a processing-time rate; return those published so far.

    The table is created if missing.  The run ends after ``n`` trades or, between two
    micro-batches, after ``run_seconds``; the next run with the same checkpoint goes on from there.
    ``producer`` names the loads of this producer in the table.  Ids take their time from
    ``start_micros`` on, which must lie after those of all stored trades.
    """
    table.create(spark)
    rows = (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", str(rows_per_batch))
        .option("startTimestamp", str(start_micros // 1000))
        .load()
        .where(F.col("value") < n)
    )
    trades = rows.select(*trade_columns(F.col("value"), seed, start_micros)).withColumn("price", decimal_to_double("price"))
    published = EpochSink(f"{out}/published")
    writer = trades.writeStream.foreachBatch(_StoreAndPublish(table, published, producer))
    query = writer.option("checkpointLocation", checkpoint).trigger(processingTime=interval).start()
    deadline = float("inf") if run_seconds is None else time.monotonic() + run_seconds
    try:
        while query.isActive and _rows_done(query) < n and time.monotonic() < deadline:
            time.sleep(0.05)
        while query.isActive and query.status["isTriggerActive"]:
            time.sleep(0.05)
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
    return published.read_all(spark, PUBLISHED).drop("epoch")
