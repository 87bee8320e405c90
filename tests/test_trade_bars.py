import pytest
from pyspark.sql import functions as F

from feedloom.functions.trade_json import PRICE_DOUBLE, decode_trades
from feedloom.operators.trade_bars import last_versions, minute_bars, with_trade_time
from feedloom.session import work_path
from feedloom.sources import tables
from feedloom.streaming import trade_streams
from tests.test_streams import deliver, rows


def test_bars_of_a_plain_count(spark):
    decoded = decode_trades(tables_lines(spark))
    trades = with_trade_time(decoded.where("accepted").select("line_id", "received_at", "symbol", "direction", "quantity", "exchange", "timestamp", PRICE_DOUBLE))
    bars = minute_bars(last_versions(trades)).orderBy("minute").collect()
    # Line 3 sends line 1 again with another price; lines 2 and 4 have no id and are trades of their own.
    assert [tuple(r)[2:] for r in bars if r["n_trades"] > 1] == [(5.0, 7.0, 5.0, 7.0, 4, 2)]
    assert [tuple(r)[2:] for r in bars if r["n_trades"] == 1] == [(9.0, 9.0, 9.0, 9.0, 1, 1)]


def tables_lines(spark):
    trade = '{"symbol": "A", "quantity": %d, "price": %d%s}'
    named = ', "timestamp": "5f3c1e00-4797-11f1-8000-000000000001"'
    values = [trade % (1, 3, named), trade % (2, 5, ""), trade % (1, 9, named), trade % (2, 7, "")]
    lines = spark.createDataFrame([(i, 1, v) for i, v in enumerate(values, 1)], "line_id long, feed int, value string")
    return lines.withColumn("received_at", F.timestamp_seconds(F.lit(1_777_852_800) + F.col("line_id")))


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1)])
def test_streamed_bars_do_not_depend_on_delivery(spark, sf0001, order):
    root = work_path(spark, "bars-test")
    lines = tables.trade_lines(spark, sf0001)
    for _ in deliver(lines, f"{root}/feed", 3, order):
        bars = trade_streams.trade_bars(spark, f"{root}/feed", f"{root}/out", f"{root}/checkpoint", max_files_per_trigger=1)
    accepted = decode_trades(lines).where("accepted")
    columns = ["symbol", "minute", "open", "high", "low", "close", "volume", "n_trades"]
    assert rows(bars, *columns) == rows(minute_bars(last_versions(with_trade_time(accepted))), *columns)
