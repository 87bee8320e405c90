"""Each stream job equals its table form over several micro-batches and a restart."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedloom import schemas
from feedloom.operators import feed_trades as ft
from feedloom.operators.ordered import positions
from feedloom.session import work_path
from feedloom.sources import feeds, tables
from feedloom.streaming import trade_streams

COLS = ["line_id", "feed", "received_at", "value"]


def deliver(lines, feed, parts, order=None):
    """Write the lines into ``feed`` as ``parts`` files, in arrival order or in ``order``; yield after each."""
    numbered = positions(lines.select(*COLS), ["received_at", "line_id"], name="_p")
    n = numbered.count()
    for k in order or range(parts):
        lo, hi = k * n // parts, (k + 1) * n // parts
        numbered.where((F.col("_p") > lo) & (F.col("_p") <= hi)).select(*COLS).coalesce(1).write.mode("append").parquet(feed)
        yield k


@pytest.fixture()
def folders(spark):
    root = work_path(spark, "stream-test")
    return f"{root}/feed", f"{root}/out", f"{root}/checkpoint"


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


ORDERS = pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0), (1, 2, 0)])


@ORDERS
def test_trade_streams_equal_table_forms(spark, sf0001, folders, order):
    feed, out, chk = folders
    lines = tables.trade_lines(spark, sf0001)
    for _ in deliver(lines, feed, 3, order):
        means = trade_streams.running_mean(spark, feed, f"{out}/m", f"{chk}/m", max_files_per_trigger=1)
        history = trade_streams.trade_history(spark, feed, f"{out}/h", f"{chk}/h", max_files_per_trigger=1)
        landed = trade_streams.land_lines(spark, feed, f"{out}/l", f"{chk}/l")
    accepted = ft.accepted(lines)
    assert rows(means, "line_id", "symbol", "avg_price") == rows(ft.running_avg_price(accepted), "line_id", "symbol", "avg_price")
    assert rows(history, "line_id", "seq_in_symbol") == rows(ft.history_numbers(accepted), "line_id", "seq_in_symbol")
    assert landed.count() == lines.count() == landed.select("line_id").distinct().count()
    rejected = spark.read.parquet(f"{out}/m/rejected")
    assert rejected.count() + accepted.count() == lines.count()


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_stream_ingest_equals_batch_ingest(spark, sf0001, folders, order):
    feed, out, chk = folders
    lines = tables.trade_lines(spark, sf0001)
    base = tables.trade_table(spark, sf0001)
    for _ in deliver(lines, feed, 2, order):
        table = trade_streams.ingest(spark, feed, base, out, chk, max_files_per_trigger=1)
    batch = ft.ingest(base, ft.accepted_with_ids(lines, base))
    assert sorted(map(repr, table.collect())) == sorted(map(repr, batch.collect()))


def test_stream_ingest_rewrites_only_days_and_exchanges_of_its_trades(spark, folders):
    feed, out, chk = folders
    old, new = "c232ab00-9414-11ec-b3c8-9f6bdeced846", "c232ab00-9614-11ec-b3c8-9f6bdeced846"
    base = spark.createDataFrame([("A", "Buy", 1, 1.0, e, i) for e in ("FTSE", "EUREX") for i in (old, new)], schemas.TRADE)
    line = '{"symbol":"A","quantity":%d,"price":2,"exchange":"FTSE","timestamp":"%s"}'
    seen = []
    # The second file arrives last, but its line is the older one.
    for line_id, quantity in ((2, 20), (1, 10)):
        spark.createDataFrame([(line_id, 1, dt.datetime(2026, 5, 4, 0, line_id), line % (quantity, old))], schemas.FEED_LINE).write.mode("append").parquet(feed)
        table = trade_streams.ingest(spark, feed, base, out, chk)
        seen.append({r[0] for r in table.select(F.input_file_name()).distinct().collect()})
        want = {("A", "Buy", 20, 2.0, "FTSE", old)} | {tuple(r) for r in base.collect() if r[4:] != ("FTSE", old)}
        assert {tuple(r) for r in table.collect()} == want and table.count() == 4
    assert len(seen[0]) == len(seen[1]) == 4 and len(seen[1] - seen[0]) == 1


def test_text_lines_stream(spark, folders):
    from feedloom.sources.feeds import text_line_stream
    from feedloom.streaming.sinks import run_stream

    feed, out, chk = folders
    spark.createDataFrame([("a b",), ("",), ("c",)], "value string").coalesce(1).write.text(feed)
    stream = text_line_stream(spark, feed=2, path=feed)
    run_stream(stream.writeStream.format("parquet").option("path", out), chk)
    got = spark.read.parquet(out).collect()
    assert sorted(r.value for r in got) == ["", "a b", "c"] and {r.feed for r in got} == {2}


def test_processing_time_trigger_runs_for_a_bounded_time(spark, sf0001, folders):
    import time

    _feed, out, chk = folders
    started = time.monotonic()
    report = trade_streams.micro_batches(
        spark, f"{sf0001}/trade_lines.parquet", out, chk, interval="1 second", run_seconds=6
    )
    assert time.monotonic() - started < 120
    total = report.agg(F.sum(F.col("n_feed1") + F.col("n_feed2"))).first()[0]
    assert total == tables.trade_lines(spark, sf0001).count()


def test_text_mean_prices_resume_and_quarantine(spark, folders):
    """The trade lines are made up for the test."""
    feed, out, chk = folders
    feeds = f"{feed}/a", f"{feed}/b"
    for folder, values, want in [
        (feeds[0], ['{"symbol":"A","price":1}', '{"symbol":"A","price":"2.5"}', "no trade"], None),
        (feeds[1], ['{"symbol":"B","price":3}', "{}"], [("", 0.0, 1), ("A", 1.75, 2), ("B", 3.0, 1)]),
        (feeds[0], ['{"symbol":"A","price":1}', '{"symbol":null}'], [("", 0.0, 1), ("A", 1.5, 3), ("B", 3.0, 1)]),
    ]:
        spark.createDataFrame([(v,) for v in values], "value string").coalesce(1).write.mode("append").text(folder)
        if want:
            means = trade_streams.text_mean_prices(spark, feeds, out, chk)
            assert rows(means, "symbol", "avg_price", "n_trades") == want
    rejected = spark.read.parquet(f"{out}/rejected")
    assert rows(rejected, "value") == [("no trade",), ('{"symbol":null}',)] and rejected.where("reason is null").count() == 0


def test_replayed_feeds_get_more_tasks_as_they_grow(spark, folders, monkeypatch):
    feed, _, _ = folders
    spark.range(1000).selectExpr("id AS line_id", "1 AS feed", "now() AS received_at", "uuid() AS value").coalesce(1).write.parquet(feed)
    cores = spark.sparkContext.defaultParallelism
    assert feeds.replay_parallelism(spark, feed) == cores
    monkeypatch.setattr(feeds, "TASK_BYTES", 1000)
    assert feeds.replay_parallelism(spark, feed) > 5 * cores


def test_a_feed_of_repeated_lines_is_spread_by_their_number(spark, folders):
    feed, _, _ = folders
    spark.range(2_000_000).selectExpr("id AS line_id", "1 AS feed", "timestamp'2024-01-01' AS received_at", "repeat('made up', 20) AS value").coalesce(1).write.parquet(feed)
    assert feeds.replay_parallelism(spark, feed) == 14
