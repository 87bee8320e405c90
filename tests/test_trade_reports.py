import datetime as dt
from decimal import Decimal

import pytest

from feedloom.operators import feed_trades as ft
from feedloom.operators import trades as ops
from feedloom.plans import trade_table_jobs
from tests.oracle import duck, rows_of_spark, rows_of_sql

ID = "c232ab00-5a20-11f1-8c3d-02a4c6e81357"


def stored(spark, rows):
    return spark.createDataFrame(
        rows, "symbol string, direction string, quantity int, price double, exchange string, timestamp string"
    )


def test_truncated_mean_quantity(spark):
    df = stored(spark, [
        ("AAPL", "Buy", 1, 10.0, "FTSE", ID.replace("c232", "0001")),
        ("AAPL", "Buy", 2, 20.0, "FTSE", ID.replace("c232", "0002")),
        ("GOOG", "Sell", 7, 5.0, "EUREX", ID),
        ("AAPL", "Sell", 99, 60.0, "NASDAQ", ID),
        ("AAPL", "BUY", 50, 1.0, "FTSE", ID),  # invalid direction: left out
    ])
    got = {(r.symbol, r.direction, r.exchange): r.avg_quantity for r in ops.avg_quantity(ops.valid_trades(df)).collect()}
    assert got == {("AAPL", "Buy", "FTSE"): 1.0, ("GOOG", "Sell", "EUREX"): 7.0, ("AAPL", "Sell", "NASDAQ"): 99.0}
    exact = {(r.symbol, r.direction): r.avg_quantity for r in ops.avg_quantity(ops.valid_trades(df), exact=True).collect()}
    assert exact[("AAPL", "Buy")] == 1.5


def test_mean_price_per_symbol(spark):
    rows = [(1, dt.datetime(2024, 1, 1, 0, 0, 1), "AAPL", Decimal(10)), (2, dt.datetime(2024, 1, 1, 0, 0, 2), "GOOG", Decimal(5)),
            (3, dt.datetime(2024, 1, 1, 0, 0, 3), "AAPL", Decimal(20)), (4, dt.datetime(2024, 1, 1, 0, 0, 11), "AAPL", Decimal(60))]
    df = spark.createDataFrame(rows, "line_id long, received_at timestamp, symbol string, price decimal(38,18)")
    means = {r.symbol: r.avg_price for r in ft.avg_price_by_symbol(df).collect()}
    assert means == {"AAPL": 30.0, "GOOG": 5.0}
    running = {r.line_id: r.avg_price for r in ft.running_avg_price(df).collect()}
    assert running == {1: 10.0, 2: 5.0, 3: 15.0, 4: 30.0}


@pytest.mark.parametrize(
    "job,sql",
    [
        ("avg_quantity", trade_table_jobs.AVG_QUANTITY_SQL),
        ("quantity_sum_count", trade_table_jobs.QUANTITY_SUM_COUNT_SQL),
        ("trades_all", trade_table_jobs.TRADES_ALL_SQL),
        ("trade_domain_check", trade_table_jobs.DOMAIN_CHECK_SQL),
    ],
)
def test_trade_table_jobs_match_sql(spark, sf001, job, sql):
    got = rows_of_spark(getattr(trade_table_jobs, job)(spark, sf001))
    want = rows_of_sql(duck(sf001), sql)
    assert got == want


def test_clustered_order_law(spark, sf001):
    rows = trade_table_jobs.trades_clustered_order(spark, sf001).collect()
    by_ex = {}
    for r in rows:
        by_ex.setdefault(r.exchange, []).append(r)
    for ex, rs in by_ex.items():
        rs.sort(key=lambda r: r.pos)
        assert [r.pos for r in rs] == list(range(1, len(rs) + 1))
        def key(r):
            u = r.timestamp.lower()
            ticks = int(u[15:18] + u[9:13] + u[0:8], 16)
            return (r.direction, r.symbol, ticks, u)
        keys = [key(r) for r in rs]
        assert keys == sorted(keys)
