"""Means and stored prices are the doubles nearest to the exact values."""

import json
import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from feedloom.operators import feed_trades as ft
from feedloom.operators import trades as trade_ops


def test_means_are_the_nearest_doubles(spark):
    rng = random.Random(4)
    groups = {"a": ["0.0001", "0", "0"], "b": ["0.1", "0.2"], "c": ["99999999999999999999", "1"], "d": ["-0.0002", "0.0001", "0"]}
    for i in range(60):
        groups[f"r{i}"] = [f"{rng.random() * 10 ** rng.randint(-6, 6):.{rng.randint(2, 18)}f}" for _ in range(rng.randint(1, 30))]
    rows = [(s, i, Decimal(p)) for s, prices in groups.items() for i, p in enumerate(prices)]
    trades = spark.createDataFrame(rows, "symbol string, line_id long, price decimal(38,18)").withColumn("received_at", F.timestamp_seconds("line_id"))
    nearest = {s: float(sum(map(Fraction, prices)) / len(prices)) for s, prices in groups.items()}
    assert {r["symbol"]: r["avg_price"] for r in ft.avg_price_by_symbol(trades).collect()} == nearest
    last = ft.running_avg_price(trades).join(trades.groupBy("symbol").agg(F.max("line_id").alias("line_id")), ["symbol", "line_id"])
    assert {r["symbol"]: r["avg_price"] for r in last.collect()} == nearest


@pytest.mark.parametrize("price", ["1.2345678901234e-8", "1e-30", "0.1", "123.4567890123456789012345678901234567890123", "7"])
def test_ingested_price_is_the_nearest_double(spark, price):
    head, tail = json.dumps({"symbol": "A", "timestamp": "5f3c1e00-4797-11f1-8000-000000000001"})[:-1], "}"
    line = spark.createDataFrame([(1, 1, f'{head}, "price": {price}{tail}')], "line_id long, feed int, value string").withColumn("received_at", F.timestamp_seconds(F.lit(0)))
    stored = spark.createDataFrame([], "symbol string, direction string, quantity int, price double, exchange string, timestamp string")
    assert [r["price"] for r in ft.ingest(stored, ft.accepted_with_ids(line, stored)).collect()] == [float(price)]


def test_price_conversion_of_any_double(spark):
    row = "'A' AS symbol, 'Buy' AS direction, 'FTSE' AS exchange, 'x' AS timestamp"
    trades = spark.sql(f"SELECT {row}, explode(array(0.1D, 1e25D, 2.5D)) AS price")
    assert [(r["price"], r["price_back"]) for r in trade_ops.price_round_trip(trades).orderBy("price").collect()] == [(0.1, 0.1), (2.5, 2.5), (1e25, None)]
