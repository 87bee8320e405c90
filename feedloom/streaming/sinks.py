"""Idempotent micro-batch sinks and the runner shared by the stream jobs.

``EpochSink`` writes each micro-batch into its own folder ``epoch=<id>`` with
overwrite, so a micro-batch replayed after a failure replaces its earlier
attempt instead of adding to it.  Readers combine the epochs: the union of all
rows, or the row of the latest epoch per key (for update-mode aggregates).
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

EPOCH = "epoch"


class EpochSink:
    """A table made of one folder per micro-batch."""

    def __init__(self, path: str, preview_rows: int = 0, name: str = "stream"):
        self.path = path.rstrip("/")
        self.preview_rows = preview_rows
        self.name = name

    def epoch_path(self, epoch_id: int) -> str:
        return f"{self.path}/{EPOCH}={epoch_id}"

    def write(self, batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(self.epoch_path(epoch_id))
        if self.preview_rows:
            written = batch.sparkSession.read.schema(batch.schema).parquet(self.epoch_path(epoch_id))
            shown = written.limit(self.preview_rows).collect()
            print(f"{self.name}, batch {epoch_id}:")
            for row in shown:
                print("  " + ", ".join(f"{k}={v!r}" for k, v in row.asDict().items()))

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        self.write(batch, epoch_id)

    def read_all(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """Every row of every epoch, with the ``epoch`` column."""
        full = T.StructType(list(schema.fields) + [T.StructField(EPOCH, T.LongType())])
        if not _exists(spark, self.path):
            return spark.createDataFrame([], full)
        return spark.read.schema(full).option("basePath", self.path).parquet(self.path)

    def read_latest(self, spark: SparkSession, schema: T.StructType, keys: list[str]) -> DataFrame:
        """Per key, the row written by the latest epoch (for update-mode outputs)."""
        rows = self.read_all(spark, schema)
        payload = F.struct(*[F.col(f.name) for f in schema.fields if f.name not in keys])
        latest = rows.groupBy(*keys).agg(F.max_by(payload, F.col(EPOCH)).alias("_row"))
        return latest.select(*[F.col(f"_row.{f.name}").alias(f.name) if f.name not in keys else F.col(f.name)
                               for f in schema.fields])

    def read_last_epoch(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """Rows of the latest epoch only (for complete-mode outputs)."""
        rows = self.read_all(spark, schema)
        last = rows.agg(F.max(EPOCH).alias("_last"))
        return rows.join(F.broadcast(last), F.col(EPOCH) == F.col("_last")).select(*[f.name for f in schema.fields])


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _stop_between_batches(query: StreamingQuery, patience_seconds: float | None) -> None:
    """Stop a query once its running micro-batch (if any) has finished, or after ``patience_seconds``."""
    deadline = time.monotonic() + (float("inf") if patience_seconds is None else patience_seconds)
    while query.isActive and query.status.get("isTriggerActive") and time.monotonic() < deadline:
        time.sleep(0.05)
    query.stop()


def run_stream(
    writer: DataStreamWriter,
    checkpoint: str,
    interval: str | None = None,
    run_seconds: float | None = None,
    name: str | None = None,
    patience_seconds: float | None = None,
) -> StreamingQuery:
    """Start a stream and stop it cleanly.

    Without ``interval`` the stream processes everything available and stops
    (replay).  With an interval such as ``'10 seconds'`` it runs micro-batches
    at that processing-time rate until ``run_seconds`` have passed, then stops.  A
    running micro-batch is finished first, unless it takes over ``patience_seconds``.
    """
    if name:
        writer = writer.queryName(name)
    return run_streams([(writer, checkpoint)], interval, run_seconds, patience_seconds)[0]


def run_streams(
    streams: list[tuple[DataStreamWriter, str]],
    interval: str | None = None,
    run_seconds: float | None = None,
    patience_seconds: float | None = None,
) -> list[StreamingQuery]:
    """Run several (stream, checkpoint folder) side by side, each as ``run_stream`` does; all stop if one fails."""
    trigger = {"availableNow": True} if interval is None else {"processingTime": interval}
    deadline = float("inf") if run_seconds is None else time.monotonic() + run_seconds
    queries: list[StreamingQuery] = []
    try:
        for writer, checkpoint in streams:
            queries.append(writer.option("checkpointLocation", checkpoint).trigger(**trigger).start())
        while any(q.isActive for q in queries) and not any(q.exception() for q in queries) and time.monotonic() < deadline:
            time.sleep(0.05)
    finally:
        for query in queries:
            if query.isActive:
                _stop_between_batches(query, patience_seconds)
    for query in queries:
        if query.exception() is not None:
            raise query.exception()
    return queries
