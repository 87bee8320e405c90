"""Laws the feed jobs must keep, checked on the stored test tables."""

from pyspark.sql import functions as F

from feedloom.functions.trade_json import decode_trades
from feedloom.operators import feed_trades as ft
from feedloom.plans import feed_jobs, stream_jobs, trade_table_jobs
from feedloom.sources import tables


def test_quality_counts_add_up(spark, sf0001):
    q = feed_jobs.trade_feed_quality(spark, sf0001)
    totals = q.agg(F.sum("n_lines"), F.sum("n_accepted"), F.sum("n_rejected")).first()
    assert totals[0] == tables.trade_lines(spark, sf0001).count() == totals[1] + totals[2]
    assert q.where(F.col("n_lines") != F.col("n_accepted") + F.col("n_rejected")).count() == 0


def test_micro_batch_report_counts_every_line(spark, sf0001):
    report = stream_jobs.stream_micro_batches(spark, sf0001)
    total = report.agg(F.sum(F.col("n_feed1") + F.col("n_feed2"))).first()[0]
    assert total == tables.trade_lines(spark, sf0001).count()
    assert report.where(F.col("first_received") > F.col("last_received")).count() == 0


def test_last_running_mean_is_the_overall_mean(spark, sf0001):
    running = feed_jobs.running_avg_price(spark, sf0001)
    lines = tables.trade_lines(spark, sf0001).select("line_id", "received_at")
    last = running.join(lines, "line_id").groupBy("symbol").agg(
        F.max_by("avg_price", F.struct("received_at", "line_id")).alias("last")
    )
    overall = feed_jobs.avg_price_by_symbol(spark, sf0001)
    joined = last.join(overall, "symbol")
    assert joined.count() == overall.count()
    assert joined.where(F.col("last") != F.col("avg_price")).count() == 0


def test_daily_series_counts_every_accepted_trade(spark, sf0001):
    series = feed_jobs.trade_daily_series(spark, sf0001)
    counted = series.agg(F.sum(F.col("params")["count"])).first()[0]
    assert counted == ft.accepted(tables.trade_lines(spark, sf0001)).count()
    assert series.where(~((F.col("params")["min"] <= F.col("value")) & (F.col("value") <= F.col("params")["max"]))).count() == 0


def test_encoded_stored_trades_decode_to_themselves(spark, sf0001):
    encoded = trade_table_jobs.trades_to_json(spark, sf0001)
    decoded = decode_trades(encoded.select(F.monotonically_increasing_id().alias("line_id"), "value"))
    assert decoded.where(~F.col("accepted")).count() == 0
    valid = trade_table_jobs.trades_all(spark, sf0001)
    back = decoded.select("symbol", "direction", "quantity", F.col("price").cast("double").alias("price"), "exchange", "timestamp")
    assert back.subtract(valid).count() == 0 and valid.subtract(back).count() == 0


def test_union_holds_every_accepted_line_of_both_feeds(spark, sf0001):
    union = stream_jobs.trade_feeds_union(spark, sf0001)
    accepted = feed_jobs.trades_from_json(spark, sf0001).where("accepted")
    assert union.count() == accepted.count()
    assert union.select("line_id").subtract(accepted.select("line_id")).count() == 0
